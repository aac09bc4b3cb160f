"""Scorecard preparation jobs: split, bin, weight of evidence, information value.

All of them start from the modelling table (transactions labelled with their
customer's risk). ``*_SQL`` constants state exact results in DuckDB SQL.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.operators import binning, sampling, woe
from creditlens.plans.common import LABELLED_SQL, load_labelled_transactions
from creditlens.session import fresh_dir, materialize
from creditlens.sources import exports
from creditlens.sources.breaks import bins_table, load_bins
from creditlens.sources.tables import read_table

# The twelve model features, in model order, and the label column of the matrix.
MODEL_FEATURES = ["Stability", "Monetary", "RiskScore", "Frequency", "Recency", "Recency_woe", "Amount",
                  "Frequency_woe", "ProviderId_woe", "ProductId_woe", "Amount_woe", "PricingStrategy_woe"]
TARGET = "vd"
SPLIT_SEED = 999


def staged_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modelling table, written once because several steps read it."""
    return materialize(load_labelled_transactions(spark, data_dir), "labelled_transactions")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """70/30 train/test split with exact class sizes, seeded by TransactionId."""
    return sampling.stratified_split(staged_labelled(spark, data_dir), seed=SPLIT_SEED)


STRATIFIED_SPLIT_SQL = "WITH " + LABELLED_SQL + """,
o AS (SELECT TransactionId, RiskLabel,
             row_number() OVER (PARTITION BY RiskLabel ORDER BY md5('999:' || TransactionId), TransactionId) - 1 AS pos,
             count(*) OVER (PARTITION BY RiskLabel) AS n
      FROM labelled)
SELECT TransactionId, RiskLabel,
       CASE WHEN pos < round_even(CAST(n AS DOUBLE) * CAST(0.7 AS DOUBLE), 0) THEN 'train' ELSE 'test' END AS split
FROM o"""


def breaks_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved break list as one row per bin, written as a reusable table."""
    bins = bins_table(read_table(spark, data_dir, "bin_breaks"))
    path = exports.write_parquet(bins, fresh_dir(spark, "breaks_table"))
    return spark.read.parquet(path)


BREAKS_TABLE_SQL = """
SELECT variable, kind, CAST(i AS INT) AS bin_id,
       CASE WHEN i > 1 THEN cut_points[i - 1] END AS lo,
       CASE WHEN i <= len(cut_points) THEN cut_points[i] END AS hi,
       CAST(NULL AS VARCHAR[]) AS levels
FROM bin_breaks, LATERAL (SELECT unnest(range(1, len(cut_points) + 2)) AS i) WHERE kind = 'numeric'
UNION ALL
SELECT variable, kind, CAST(i AS INT), NULL, NULL, string_split(level_groups[i], '%,%')
FROM bin_breaks, LATERAL (SELECT unnest(range(1, len(level_groups) + 1)) AS i) WHERE kind = 'categorical'"""


def supplied_bins(spark: SparkSession, data_dir: str):
    """The saved break list of the data folder, as bin definitions."""
    return load_bins(read_table(spark, data_dir, "bin_breaks"))


def woe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, bad rate, WoE and IV per bin of the supplied break list."""
    return woe.woe_table(load_labelled_transactions(spark, data_dir), supplied_bins(spark, data_dir))


_WOE_VARIABLES_NUMERIC = ["Amount", "FraudResult", "Recency", "Frequency", "Monetary", "Stability"]
_WOE_VARIABLES_TEXT = ["ChannelId", "PricingStrategy", "ProductCategory", "ProductId", "ProviderId"]

_BINNED_SQL = LABELLED_SQL + """,
long AS (""" + "\nUNION ALL ".join(
    [f"SELECT TransactionId, RiskLabel, '{v}' AS variable, CAST({v} AS DOUBLE) AS x, CAST(NULL AS VARCHAR) AS s "
     f"FROM labelled" for v in _WOE_VARIABLES_NUMERIC]
    + [f"SELECT TransactionId, RiskLabel, '{v}', NULL, CAST({v} AS VARCHAR) FROM labelled"
       for v in _WOE_VARIABLES_TEXT]) + """),
cat_levels AS (
  SELECT variable, i AS bin_id, unnest(string_split(level_groups[i], '%,%')) AS level
  FROM bin_breaks, LATERAL (SELECT unnest(range(1, len(level_groups) + 1)) AS i) WHERE kind = 'categorical'),
first_bin AS (SELECT variable, level, min(bin_id) AS bin_id FROM cat_levels GROUP BY ALL),
binned AS (
  SELECT l.TransactionId, l.RiskLabel, l.variable,
         CASE WHEN b.kind = 'numeric' THEN
                CASE WHEN l.x IS NULL THEN 'missing'
                     ELSE CAST(1 + len(list_filter(b.cut_points, lambda c: c <= l.x)) AS VARCHAR) END
              ELSE CASE WHEN l.s IS NULL THEN 'missing' ELSE coalesce(CAST(f.bin_id AS VARCHAR), 'unlisted') END
         END AS bin
  FROM long l JOIN bin_breaks b USING (variable)
  LEFT JOIN first_bin f ON f.variable = l.variable AND f.level = l.s),
counts AS (SELECT variable, bin, count(*) AS count, count(*) FILTER (WHERE RiskLabel <> 0) AS good,
                  count(*) FILTER (WHERE RiskLabel = 0) AS bad FROM binned GROUP BY ALL),
adj AS (SELECT *, CASE WHEN bad = 0 THEN 0.9 ELSE bad END AS ab, CASE WHEN good = 0 THEN 0.9 ELSE good END AS ag
        FROM counts),
shares AS (SELECT *, ab / sum(ab) OVER (PARTITION BY variable) AS pb, ag / sum(ag) OVER (PARTITION BY variable) AS pg,
                  count / sum(count) OVER (PARTITION BY variable) AS count_distr FROM adj),
woe_bins AS (SELECT variable, bin, count, count_distr, good, bad, bad / count AS badprob, ln(pb / pg) AS woe,
                    (pb - pg) * ln(pb / pg) AS bin_iv FROM shares),
woe_tab AS (SELECT *, sum(bin_iv) OVER (PARTITION BY variable) AS total_iv FROM woe_bins)"""

WOE_TABLE_SQL = "WITH " + _BINNED_SQL + "\nSELECT * FROM woe_tab"


def woe_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per variable, whether the bad rate moves monotonically across the bins."""
    return woe.woe_trend(woe_table(spark, data_dir))


WOE_TREND_SQL = "WITH " + _BINNED_SQL + """,
o AS (SELECT variable, CAST(bin AS INT) AS id, badprob FROM woe_tab WHERE bin NOT IN ('missing', 'unlisted')),
d AS (SELECT variable, id, sign(badprob - lag(badprob) OVER (PARTITION BY variable ORDER BY id)) AS dir FROM o),
p AS (SELECT *, lag(dir) OVER (PARTITION BY variable ORDER BY id) AS prev FROM d)
SELECT variable, CAST(count(*) AS INT) AS n_bins,
       CASE WHEN count(*) = 1 THEN 'flat'
            WHEN count(*) FILTER (WHERE dir > 0) = count(*) - 1 THEN 'increasing'
            WHEN count(*) FILTER (WHERE dir < 0) = count(*) - 1 THEN 'decreasing' ELSE 'mixed' END AS trend,
       CAST(count(*) FILTER (WHERE dir = 0 OR dir <> prev) AS INT) AS n_reversals
FROM p GROUP BY variable"""


def fitted_woe(labelled: DataFrame, spark: SparkSession, data_dir: str):
    """The supplied break list, and the WoE of its bins fitted on the modelling table."""
    bins = supplied_bins(spark, data_dir)
    return bins, woe.woe_lookup(woe.woe_table(labelled, bins))


WOE_COLUMNS = [f"{v}_woe" for v in ["Amount", "FraudResult", "Recency", "Frequency", "Monetary", "Stability",
                                    "ChannelId", "PricingStrategy", "ProductCategory", "ProductId", "ProviderId"]]


def woe_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each binned feature of every labelled transaction replaced by its bin's WoE."""
    labelled = staged_labelled(spark, data_dir)
    return woe.woe_apply(labelled, *fitted_woe(labelled, spark, data_dir)).select("TransactionId", *WOE_COLUMNS)


WOE_APPLY_SQL = "WITH " + _BINNED_SQL + """,
applied AS (SELECT b.TransactionId, b.variable, coalesce(w.woe, 0.0) AS woe
            FROM binned b LEFT JOIN woe_tab w USING (variable, bin)),
wide AS (PIVOT applied ON variable IN (""" + ", ".join(f"'{c[:-4]}'" for c in WOE_COLUMNS) + """)
         USING any_value(woe) GROUP BY TransactionId)
SELECT TransactionId, """ + ", ".join(f'"{c[:-4]}" AS {c}' for c in WOE_COLUMNS) + " FROM wide"


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model matrix: twelve fixed features and the label ``vd``."""
    labelled = staged_labelled(spark, data_dir)
    return model_matrix(labelled, *fitted_woe(labelled, spark, data_dir))


def model_matrix(labelled: DataFrame, bins: list, lookup: dict, keep: tuple[str, ...] = ()) -> DataFrame:
    """The model columns of every labelled transaction, and ``keep``: a projection, no join."""
    raw = [f for f in MODEL_FEATURES if not f.endswith("_woe")]
    encoded = woe.woe_apply(labelled, bins, lookup, keep=["TransactionId", *raw, "RiskLabel", *keep])
    return encoded.select("TransactionId", *MODEL_FEATURES, F.col("RiskLabel").alias(TARGET), *keep)


def labelled_with_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modelling table, written once, with the train/test split of every transaction."""
    return sampling.with_split(staged_labelled(spark, data_dir), seed=SPLIT_SEED)


SELECT_FEATURES_SQL = ("WITH w AS (" + WOE_APPLY_SQL + "), " + LABELLED_SQL + """
SELECT l.TransactionId, l.Stability, l.Monetary, l.RiskScore, l.Frequency, l.Recency, w.Recency_woe, l.Amount,
       w.Frequency_woe, w.ProviderId_woe, w.ProductId_woe, w.Amount_woe, w.PricingStrategy_woe, l.RiskLabel AS vd
FROM labelled l JOIN w USING (TransactionId)""")


def information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Information value of every feature, one bin per distinct value."""
    return woe.information_value(staged_labelled(spark, data_dir))


_VALUE_COUNTS_SQL = LABELLED_SQL + """,
vlong AS (""" + "\nUNION ALL ".join(
    f"SELECT RiskLabel, '{v}' AS variable, CAST({v} AS VARCHAR) AS value FROM labelled"
    for v in woe.IV_VARIABLES if v not in ("Amount", "Monetary", "Stability", "RiskScore")) + "\nUNION ALL " + (
    "\nUNION ALL ".join(
        f"SELECT RiskLabel, '{v}', CAST({v} AS VARCHAR) FROM labelled"
        for v in ("Amount", "Monetary", "Stability", "RiskScore"))) + """),
vc AS (SELECT variable, value, count(*) AS n, count(*) FILTER (WHERE RiskLabel = 1) AS e FROM vlong GROUP BY ALL),
iv AS (SELECT variable, CASE WHEN e = 0 THEN 0.9 ELSE e END AS e, CASE WHEN n - e = 0 THEN 0.9 ELSE n - e END AS g
       FROM vc),
ivs AS (SELECT variable, sum((e / te - g / tg) * ln((e / te) / (g / tg))) AS info_value
        FROM iv JOIN (SELECT variable, sum(e) AS te, sum(g) AS tg FROM iv GROUP BY variable) USING (variable)
        GROUP BY variable)"""

INFORMATION_VALUE_SQL = "WITH " + _VALUE_COUNTS_SQL + "\nSELECT variable, info_value FROM ivs"


def iv_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each variable's information value banded from not useful to very strong."""
    return woe.iv_strength(information_value(spark, data_dir))


IV_STRENGTH_SQL = "WITH " + _VALUE_COUNTS_SQL + """
SELECT variable, info_value,
       CASE WHEN info_value >= 0.5 THEN 'very strong' WHEN info_value >= 0.3 THEN 'strong'
            WHEN info_value >= 0.1 THEN 'medium' WHEN info_value >= 0.02 THEN 'weak' ELSE 'not useful' END AS strength
FROM ivs"""


def variable_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features screened by IV, missing rate and dominance of one value."""
    return woe.variable_filter(materialize(woe.value_counts(staged_labelled(spark, data_dir), woe.IV_VARIABLES), "value_counts"))


VARIABLE_FILTER_SQL = "WITH " + _VALUE_COUNTS_SQL + """,
sh AS (SELECT variable, sum(n) AS total, sum(n) FILTER (WHERE value IS NULL) AS missing,
              max(n) FILTER (WHERE value IS NOT NULL) AS top FROM vc GROUP BY variable)
SELECT variable, info_value, coalesce(missing, 0) / total AS missing_rate, coalesce(top, 0) / total AS top_share,
       info_value >= 0.02 AND coalesce(missing, 0) / total <= 0.95 AND coalesce(top, 0) / total <= 0.95 AS kept
FROM ivs JOIN sh USING (variable)"""


def level_risk_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-risk share per level of each categorical feature."""
    return woe.level_risk_rates(load_labelled_transactions(spark, data_dir))


LEVEL_RISK_RATES_SQL = "WITH " + _VALUE_COUNTS_SQL + """
SELECT variable, value AS level, n, e AS n_high_risk, e / n AS high_risk_rate,
       CAST(row_number() OVER (PARTITION BY variable ORDER BY e / n, value) AS INT) AS rate_rank
FROM vc WHERE value IS NOT NULL AND variable IN ('ProviderId', 'ProductId', 'ProductCategory', 'ChannelId',
                                                 'PricingStrategy')"""


def monotonic_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supervised monotone bins of each numeric feature."""
    return binning.monotonic_breaks(load_labelled_transactions(spark, data_dir))


def directional_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monotone bins of each numeric feature, rising or falling, whichever tells more."""
    return binning.directional_breaks(load_labelled_transactions(spark, data_dir))


def categorical_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Levels of the five categorical features grouped by similar risk."""
    return binning.categorical_breaks(load_labelled_transactions(spark, data_dir))


def quantile_prebinning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate equal-frequency cut points of each numeric feature."""
    return binning.quantile_cut_points(load_labelled_transactions(spark, data_dir))


def training_frames(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list]:
    """Label, split, fit breaks on train, encode by WoE and select the features.

    Numeric breaks come from monotone binning and categorical ones from level
    grouping, both fitted on the training rows only; WoE values are fitted on
    train and applied to both splits. Returns the model matrix with ``split``
    and the fitted bins.
    """
    from creditlens.sources.breaks import VariableBins

    labelled = labelled_with_split(spark, data_dir)
    train = labelled.where(F.col("split") == "train")
    numeric = binning.monotonic_breaks(train).where(F.col("bin_no") > 1).collect()
    grouped = binning.categorical_breaks(train).collect()
    cuts: dict[str, list] = {}
    for r in numeric:
        cuts.setdefault(r.variable, []).append(r.min_value)
    fitted = [VariableBins(v, "numeric", cut_points=sorted(cuts.get(v, [])))
              for v in binning.NUMERIC_VARIABLES if v in labelled.columns]
    groups: dict[str, list] = {}
    for r in sorted(grouped, key=lambda r: (r.variable, r.bin_no)):
        groups.setdefault(r.variable, []).append(list(r.levels))
    fitted += [VariableBins(v, "categorical", groups=g) for v, g in groups.items()]
    lookup = woe.woe_lookup(woe.woe_table(train, fitted))
    return model_matrix(labelled, fitted, lookup, keep=("split",)), fitted


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw transactions to the selected train and test matrices, with breaks
    and weights of evidence fitted on the training rows.

    The fitted breaks are saved as a break list (the same layout as a
    supplied one) so later jobs can bin with them.
    """
    from creditlens.sources.breaks import bins_to_breaks

    matrix, fitted = training_frames(spark, data_dir)
    bins_to_breaks(spark, fitted).write.parquet(fresh_dir(spark, "fitted_breaks"))
    return matrix


def train_test_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the train and test model matrices partitioned by split; read them back."""
    labelled = labelled_with_split(spark, data_dir)
    matrix = model_matrix(labelled, *fitted_woe(labelled, spark, data_dir), keep=("split",))
    path = exports.write_parquet(matrix, os.path.join(fresh_dir(spark, "train_test"), "matrix"), ["split"])
    return spark.read.parquet(path)


def split_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train/test split in which all transactions of a customer are on one side."""
    return sampling.grouped_split(load_labelled_transactions(spark, data_dir), seed=SPLIT_SEED).select(
        "TransactionId", "CustomerId", "RiskLabel", "split")


SPLIT_BY_CUSTOMER_SQL = "WITH " + LABELLED_SQL + """,
c AS (SELECT DISTINCT CustomerId, RiskLabel FROM labelled),
o AS (SELECT CustomerId, row_number() OVER (PARTITION BY RiskLabel ORDER BY md5('999:' || CustomerId), CustomerId) - 1 AS pos,
             count(*) OVER (PARTITION BY RiskLabel) AS n FROM c)
SELECT TransactionId, CustomerId, RiskLabel,
       CASE WHEN pos < round_even(CAST(n AS DOUBLE) * CAST(0.7 AS DOUBLE), 0) THEN 'train' ELSE 'test' END AS split
FROM labelled JOIN o USING (CustomerId)"""


def segment_risk_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-risk share and volume per (ProductCategory, ChannelId) segment of
    the labelled transactions; null levels form their own segment."""
    return woe.segment_risk_rates(load_labelled_transactions(spark, data_dir))


SEGMENT_RISK_RATES_SQL = "WITH " + LABELLED_SQL + """
SELECT ProductCategory, ChannelId, count(*) AS n, count(*) FILTER (WHERE RiskLabel = 1) AS n_high_risk,
       count(*) FILTER (WHERE RiskLabel = 1) / count(*) AS high_risk_rate,
       count(*) / (SELECT count(*) FROM labelled) AS share,
       CAST(coalesce(sum(CAST(Amount AS DECIMAL(38,10))), 0) AS DOUBLE) AS total_amount
FROM labelled GROUP BY ProductCategory, ChannelId"""
