"""Weight of evidence (WoE) and information value (IV).

For a bin with event share ``pe`` (its events over all events of the
variable) and non-event share ``pn``, ``WoE = ln(pe / pn)`` and the bin's IV is
``(pe - pn) * WoE``; a variable's IV sums its bins. A zero count becomes 0.9
before the shares are taken, so empty classes give finite values.

Binning assigns every row a bin label with one projection built from the
break list (a fixed-size parameter held on the driver); counting is a grouped
aggregation over (variable, bin) rows, so its shuffle carries one row per bin
and task. Only per-bin tables, whose size the break list bounds, are ever
collected.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.sources.breaks import VariableBins

MISSING = "missing"
UNLISTED = "unlisted"
ZERO_COUNT = 0.9
IV_VARIABLES = ["ProviderId", "ProductId", "ProductCategory", "ChannelId", "Amount", "PricingStrategy",
                "FraudResult", "Recency", "Frequency", "Monetary", "Stability", "RiskScore"]
CATEGORICAL = ["ProviderId", "ProductId", "ProductCategory", "ChannelId", "PricingStrategy"]
# Variables of one grain: codes of few values, and what all transactions of a customer share.
CODES = [*CATEGORICAL, "FraudResult"]
CUSTOMER_VALUES = ["Recency", "Frequency", "Monetary", "Stability", "RiskScore"]
# Information value bands: lower bound and name.
IV_BANDS = [(0.5, "very strong"), (0.3, "strong"), (0.1, "medium"), (0.02, "weak")]


def _smoothed(c: str) -> Column:
    """A count as double, with zero replaced by the smoothing constant."""
    return F.when(F.col(c) == 0, F.lit(ZERO_COUNT)).otherwise(F.col(c).cast("double"))


def bin_label(vb: VariableBins, value: Column) -> Column:
    """Bin of a value as text: the bin number, ``missing`` or ``unlisted``.

    Numeric bins are [lo, hi): the number is 1 plus the cut points <= value.
    Categorical levels are matched as exact text; a level in no group is
    ``unlisted``.
    """
    if vb.kind == "numeric":
        idx = F.lit(1)
        for c in vb.cut_points:
            idx = idx + F.when(value >= F.lit(c), 1).otherwise(0)
        return F.when(value.isNull(), F.lit(MISSING)).otherwise(idx.cast("string"))
    pairs = {}
    for i, group in enumerate(vb.groups, start=1):
        for level in group:
            pairs.setdefault(level, str(i))
    if not pairs:
        return F.when(value.isNull(), F.lit(MISSING)).otherwise(F.lit(UNLISTED))
    lookup = F.create_map(*[x for k, v in pairs.items() for x in (F.lit(k), F.lit(v))])
    return (F.when(value.isNull(), F.lit(MISSING))
             .otherwise(F.coalesce(F.try_element_at(lookup, value.cast("string")), F.lit(UNLISTED))))


def usable_bins(df: DataFrame, bins: Sequence[VariableBins]) -> list[VariableBins]:
    return [vb for vb in bins if vb.variable in df.columns]


def woe_table(df: DataFrame, bins: Sequence[VariableBins], label: str = "RiskLabel",
              event: int = 0, groups: Sequence[str] = ()) -> DataFrame:
    """Counts, bad rate, WoE and IV of every non-empty bin of every variable.

    ``bad`` counts rows whose label equals ``event`` and ``good`` the others.
    With ``groups`` (for example an uploaded file) every group is fitted on
    its own rows.
    """
    groups = list(groups)
    bins = usable_bins(df, bins)
    labelled = df.select(*groups, F.col(label),
                         *[bin_label(vb, F.col(vb.variable)).alias(vb.variable) for vb in bins])
    return woe_table_of_labels(labelled, [vb.variable for vb in bins], label, event, groups)


def woe_table_of_labels(labelled: DataFrame, variables: Sequence[str], label: str = "RiskLabel",
                        event: int = 0, groups: Sequence[str] = ()) -> DataFrame:
    """The WoE table of rows whose ``variables`` columns already hold bin labels."""
    groups = list(groups)
    long = labelled.select(*groups, F.col(label).alias("_y"), *variables).unpivot(
        [*groups, "_y"], list(variables), "variable", "bin")
    counts = long.groupBy(*groups, "variable", "bin").agg(
        F.count(F.lit(1)).alias("count"),
        F.count_if(F.col("_y") != event).alias("good"),
        F.count_if(F.col("_y") == event).alias("bad"))
    return woe_from_counts(counts, "bad", "good", [*groups, "variable"])


def woe_from_counts(counts: DataFrame, event: str, non_event: str,
                    group: str | Sequence[str] = "variable") -> DataFrame:
    """WoE columns from per-bin event and non-event counts.

    The window runs over one variable's bins, a table the break list bounds.
    """
    group = [group] if isinstance(group, str) else list(group)
    per_var = Window.partitionBy(*group)
    adj = _smoothed
    pb = adj(event) / F.sum(adj(event)).over(per_var)
    pg = adj(non_event) / F.sum(adj(non_event)).over(per_var)
    out = counts.select(
        "*", (F.col("count") / F.sum("count").over(per_var)).alias("count_distr"),
        (F.col(event) / F.col("count")).alias("badprob"),
        pb.alias("_pb"), pg.alias("_pg"))
    out = out.withColumn("woe", F.ln(F.col("_pb") / F.col("_pg")))
    out = out.withColumn("bin_iv", (F.col("_pb") - F.col("_pg")) * F.col("woe"))
    return out.withColumn("total_iv", F.sum("bin_iv").over(per_var)).select(
        *group, "bin", "count", "count_distr", non_event, event, "badprob", "woe", "bin_iv", "total_iv")


def woe_trend(table: DataFrame) -> DataFrame:
    """Whether each variable's bad rate rises or falls at every step across bins.

    Bins are ordered by number (``missing`` and ``unlisted`` left out). A
    reversal is a step whose direction differs from the previous step's; one
    between equal rates always is, also the first.
    """
    ordered = table.where(~F.col("bin").isin(MISSING, UNLISTED)).withColumn(
        "_id", F.col("bin").cast("int"))
    w = Window.partitionBy("variable").orderBy("_id")
    step = F.signum(F.col("badprob") - F.lag("badprob").over(w))
    dirs = ordered.withColumn("_dir", step)
    dirs = dirs.withColumn("_prev", F.lag("_dir").over(w))
    change = F.when((F.col("_dir") == 0) | (F.col("_dir") != F.col("_prev")), 1)
    per = dirs.groupBy("variable").agg(
        F.count(F.lit(1)).cast("int").alias("n_bins"),
        F.count(change).cast("int").alias("n_reversals"),
        F.count_if(F.col("_dir") > 0).alias("_up"),
        F.count_if(F.col("_dir") < 0).alias("_down"))
    steps = F.col("n_bins") - 1
    trend = (F.when(F.col("n_bins") == 1, "flat")
              .when(F.col("_up") == steps, "increasing")
              .when(F.col("_down") == steps, "decreasing")
              .otherwise("mixed"))
    return per.select("variable", "n_bins", trend.alias("trend"), "n_reversals")


def woe_lookup(table: DataFrame) -> dict[str, dict[str, float]]:
    """Collect a WoE table (bounded by the break list) as variable -> bin -> woe."""
    out: dict[str, dict[str, float]] = {}
    for r in table.select("variable", "bin", "woe").collect():
        out.setdefault(r.variable, {})[r.bin] = r.woe
    return out


def woe_apply(df: DataFrame, bins: Sequence[VariableBins], lookup: dict[str, dict[str, float]],
              keep: Sequence[str] = ("TransactionId",)) -> DataFrame:
    """Add ``{variable}_woe`` for each fitted variable; a bin without a fitted
    WoE (for example a level never seen in fitting) gets 0."""
    cols = {}
    for vb in usable_bins(df, bins):
        table = lookup.get(vb.variable, {})
        if table:
            m = F.create_map(*[x for k, v in table.items() for x in (F.lit(k), F.lit(float(v)))])
            woe = F.coalesce(F.try_element_at(m, bin_label(vb, F.col(vb.variable))), F.lit(0.0))
        else:
            woe = F.lit(0.0)
        cols[f"{vb.variable}_woe"] = woe
    return df.select(*keep, *[e.alias(n) for n, e in cols.items()])


# Separates a variable name from a level inside one lookup key.
_KEY_SEP = "\u0001"


def woe_apply_by_join(df: DataFrame, bins: Sequence[VariableBins], table: DataFrame,
                      keep: Sequence[str], groups: Sequence[str]) -> DataFrame:
    """Like :func:`woe_apply`, for one WoE table per group (for example per
    uploaded file), too many to hold on the driver."""
    labels = {vb.variable: bin_label(vb, F.col(vb.variable)) for vb in usable_bins(df, bins)}
    return _woe_of_labels(df, labels, table, keep, groups)


def woe_apply_labels_by_join(labelled: DataFrame, variables: Sequence[str], table: DataFrame,
                             keep: Sequence[str], groups: Sequence[str]) -> DataFrame:
    """``{variable}_woe`` from bin-label columns and one WoE table per group."""
    return _woe_of_labels(labelled, {v: F.col(v) for v in variables}, table, keep, groups)


def _woe_of_labels(df: DataFrame, labels: dict[str, Column], table: DataFrame,
                   keep: Sequence[str], groups: Sequence[str]) -> DataFrame:
    """Fold each group's WoE table into one map, join it once and look every
    bin up; a bin without a fitted WoE gets 0. The bins bound a map's size."""
    entry = F.struct(F.concat("variable", F.lit(_KEY_SEP), "bin"), "woe")
    maps = table.groupBy(*groups).agg(F.map_from_entries(F.collect_list(entry)).alias("_woe"))
    value = lambda v, label: F.coalesce(F.try_element_at(F.col("_woe"), F.concat(F.lit(v + _KEY_SEP), label)), F.lit(0.0))
    return df.join(maps, list(groups), "left").select(*groups, *keep, *[value(v, label).alias(f"{v}_woe") for v, label in labels.items()])


def fitted_bin_labels(df: DataFrame, numeric_bins: DataFrame, level_groups: DataFrame,
                      numeric: Sequence[str], categorical: Sequence[str],
                      keep: Sequence[str], groups: Sequence[str]) -> DataFrame:
    """Bin labels from breaks fitted per group (for example per uploaded file).

    ``numeric_bins`` has (groups, variable, bin_no, min_value) as fitted by
    monotone binning; a value's bin is 1 plus the bins above the first whose
    smallest value it reaches. ``level_groups`` has (groups, variable, bin_no,
    levels). Both are folded into one row per group (cut points and a level
    lookup, their size bounded by the bins), joined on the group columns.
    """
    groups = list(groups)
    cuts = (numeric_bins.where(F.col("bin_no") > 1)
                        .groupBy(*groups, "variable")
                        .agg(F.array_sort(F.collect_list("min_value")).alias("_c"))
                        .groupBy(*groups)
                        .agg(F.map_from_entries(F.collect_list(F.struct("variable", "_c"))).alias("_cuts")))
    levels = (level_groups.select(*groups, "variable", "bin_no", F.explode("levels").alias("_level"))
                          .groupBy(*groups)
                          .agg(F.map_from_entries(F.collect_list(F.struct(
                              F.concat("variable", F.lit(_KEY_SEP), "_level"), "bin_no"))).alias("_levels")))
    joined = df.join(cuts, groups, "left").join(levels, groups, "left")
    out = {}
    for v in numeric:
        c = F.coalesce(F.try_element_at(F.col("_cuts"), F.lit(v)), F.array().cast("array<double>"))
        idx = F.size(F.filter(c, lambda x: x <= F.col(v).cast("double"))) + 1
        out[v] = F.when(F.col(v).isNull(), F.lit(MISSING)).otherwise(idx.cast("string"))
    for v in categorical:
        hit = F.try_element_at(F.col("_levels"), F.concat(F.lit(v + _KEY_SEP), F.col(v).cast("string")))
        out[v] = F.when(F.col(v).isNull(), F.lit(MISSING)).otherwise(
            F.coalesce(hit.cast("string"), F.lit(UNLISTED)))
    return joined.select(*keep, *groups, *[e.alias(n) for n, e in out.items()])


def value_counts(df: DataFrame, variables: Sequence[str], label: str = "RiskLabel") -> DataFrame:
    """Rows and label-1 rows per (variable, exact value text), null a value too.

    Rows are first counted per combination of the variables of one grain: codes
    have few combinations, and what belongs to a customer has one per customer.
    Only these counts are then turned into a row per variable.
    """
    grains = [[v for v in grain if v in variables] for grain in (CODES, CUSTOMER_VALUES)]
    grains += [[v] for v in variables if v not in CODES + CUSTOMER_VALUES]
    parts = []
    for grain in filter(None, grains):
        counts = df.groupBy(*grain, F.col(label).alias("_y")).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(counts.unpivot(["_y", "_n"], [F.col(v).cast("string").alias(v) for v in grain], "variable", "value"))
    long = reduce(DataFrame.unionByName, parts)
    return long.groupBy("variable", "value").agg(F.sum("_n").alias("n"), F.sum(F.when(F.col("_y") == 1, F.col("_n")).otherwise(0)).alias("e"))


def information_value(df: DataFrame, variables: Sequence[str] = IV_VARIABLES,
                      label: str = "RiskLabel") -> DataFrame:
    """IV of each variable with one bin per distinct value, strongest first."""
    return information_value_of(value_counts(df, variables, label))


def information_value_of(counts: DataFrame) -> DataFrame:
    """IV of each variable from its value counts.

    Totals per variable come from a grouped aggregate and join back broadcast
    (one row per variable); no window ever holds a variable's values.
    """
    counts = counts.withColumn("g", F.col("n") - F.col("e"))
    adj = _smoothed
    adjusted = counts.select("variable", adj("e").alias("e"), adj("g").alias("g"))
    totals = adjusted.groupBy("variable").agg(F.sum("e").alias("te"), F.sum("g").alias("tg"))
    pe, pg = F.col("e") / F.col("te"), F.col("g") / F.col("tg")
    iv = (adjusted.join(F.broadcast(totals), "variable")
                  .groupBy("variable").agg(F.sum((pe - pg) * F.ln(pe / pg)).alias("info_value")))
    return iv.orderBy(F.col("info_value").desc(), "variable")


def iv_strength(iv: DataFrame) -> DataFrame:
    """Band each variable's IV from 'not useful' to 'very strong'."""
    band = F.lit("not useful")
    for lower, name in reversed(IV_BANDS):
        band = F.when(F.col("info_value") >= lower, F.lit(name)).otherwise(band)
    return iv.select("variable", "info_value", band.alias("strength"))


def variable_filter(counts: DataFrame, min_iv: float = 0.02, max_missing: float = 0.95, max_top: float = 0.95) -> DataFrame:
    """Screen variables by IV, missing rate and the share of their commonest
    value; ``counts`` are their value counts, read twice."""
    iv = information_value_of(counts)
    shares = counts.groupBy("variable").agg(
        F.sum("n").alias("_total"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("_missing"),
        F.max(F.when(F.col("value").isNotNull(), F.col("n"))).alias("_top"))
    out = iv.join(shares, "variable").select(
        "variable", "info_value",
        (F.col("_missing") / F.col("_total")).alias("missing_rate"),
        (F.coalesce(F.col("_top"), F.lit(0)) / F.col("_total")).alias("top_share"))
    kept = ((F.col("info_value") >= min_iv) & (F.col("missing_rate") <= max_missing)
            & (F.col("top_share") <= max_top))
    return out.withColumn("kept", kept)


def level_risk_rates(df: DataFrame, variables: Sequence[str] = CATEGORICAL,
                     label: str = "RiskLabel") -> DataFrame:
    """High-risk share per level of each categorical variable, lowest rate first.

    The rank window runs over one variable's distinct levels, never its rows.
    """
    counts = value_counts(df, variables, label).where(F.col("value").isNotNull())
    rate = F.col("e") / F.col("n")
    order = Window.partitionBy("variable").orderBy(rate.asc(), F.col("value").asc())
    return counts.select("variable", F.col("value").alias("level"), "n", F.col("e").alias("n_high_risk"),
                         rate.alias("high_risk_rate"),
                         F.row_number().over(order).cast("int").alias("rate_rank"))


def segment_risk_rates(df: DataFrame, segments: Sequence[str] = ("ProductCategory", "ChannelId"),
                       label: str = "RiskLabel") -> DataFrame:
    """High-risk share, volume and money per segment (a combination of levels).

    One grouped aggregation; the segment's share of all transactions comes
    from a one-row total joined back.
    """
    segments = list(segments)
    per = df.groupBy(*segments).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == 1).alias("n_high_risk"),
        F.coalesce(F.sum(F.col("Amount").cast("decimal(38,10)")), F.lit(0).cast("decimal(38,10)"))
         .cast("double").alias("total_amount"))
    total = df.agg(F.count(F.lit(1)).alias("_total"))
    return per.crossJoin(F.broadcast(total)).select(
        *segments, "n", "n_high_risk", (F.col("n_high_risk") / F.col("n")).alias("high_risk_rate"),
        (F.col("n") / F.col("_total")).alias("share"), "total_amount")
