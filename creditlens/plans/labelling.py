"""Customer risk labelling jobs: RFMS measures, ranks, scores and labels.

Each job takes a session and the folder holding the input tables and returns
a DataFrame. The ``*_SQL`` constants state the same results in DuckDB SQL over
the same tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.operators import ordered, profile
from creditlens.operators import rfms as rfms_ops
from creditlens.plans.common import (
    RFMS_INPUT,
    LABELLED_SQL,
    LABELS_SQL,
    TRANSACTIONS_SQL,
    load_labelled_transactions,
    load_labels,
    load_transactions,
)
from creditlens.session import materialize


def customer_risk_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every customer high (1) or low (0) risk from RFMS ranks."""
    return load_labels(spark, data_dir)


CUSTOMER_RISK_LABELS_SQL = "WITH " + LABELS_SQL + "\nSELECT * FROM labels"


def rfms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer Recency, Frequency, Monetary and (unrounded) Stability."""
    return rfms_ops.rfms(load_transactions(spark, data_dir, RFMS_INPUT))


RFMS_SQL = "WITH " + TRANSACTIONS_SQL + """,
latest AS (SELECT max(start_time) AS as_of FROM tx)
SELECT CustomerId,
       CAST(floor((epoch(any_value(as_of)) - epoch(max(start_time))) / 86400) AS BIGINT) AS Recency,
       count(*) AS Frequency,
       CAST(coalesce(sum(CAST(Amount AS DECIMAL(38,10))), 0) AS DOUBLE) AS Monetary,
       coalesce(stddev_samp(Amount), 0) AS Stability
FROM tx, latest WHERE CustomerId IS NOT NULL GROUP BY CustomerId"""


def average_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by Monetary in both directions; ties share the mean rank."""
    measures = materialize(rfms_ops.rfms(load_transactions(spark, data_dir, RFMS_INPUT)).select("CustomerId", "Monetary"), "customer_money")
    ranks = ordered.value_ranks(measures, "Monetary")
    return measures.join(
        ranks.select("Monetary", "rank_asc", "rank_desc"), "Monetary").select(
        "CustomerId", "Monetary", "rank_asc", "rank_desc")


AVERAGE_RANK_SQL = "WITH " + TRANSACTIONS_SQL + """,
m AS (SELECT CustomerId, CAST(coalesce(sum(CAST(Amount AS DECIMAL(38,10))), 0) AS DOUBLE) AS Monetary
      FROM tx WHERE CustomerId IS NOT NULL GROUP BY CustomerId)
SELECT CustomerId, Monetary,
       CAST(rank() OVER (ORDER BY Monetary) + (count(*) OVER (PARTITION BY Monetary) - 1) / 2.0 AS DOUBLE) AS rank_asc,
       CAST(rank() OVER (ORDER BY Monetary DESC) + (count(*) OVER (PARTITION BY Monetary) - 1) / 2.0 AS DOUBLE) AS rank_desc
FROM m"""


def risk_label_quartile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alternative label: high risk above the first quartile of the scores."""
    labels = load_labels(spark, data_dir).select("CustomerId", "RiskScore")
    return rfms_ops.relabel_at_quantile(labels, 0.25).select("CustomerId", "RiskScore", "RiskLabel")


RISK_LABEL_QUARTILE_SQL = "WITH " + LABELS_SQL + """,
q AS (SELECT quantile_cont(RiskScore, 0.25) AS q1 FROM labels)
SELECT CustomerId, RiskScore, CAST(CASE WHEN RiskScore > q1 THEN 1 ELSE 0 END AS INT) AS RiskLabel
FROM labels, q"""


def approx_risk_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels cut at an approximate median score, in one aggregation pass."""
    labels = load_labels(spark, data_dir).select("CustomerId", "RiskScore")
    return rfms_ops.relabel_approximately(labels, 0.5).select("CustomerId", "RiskScore", "RiskLabel")


def rfms_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per cell of a 10x10x10 Recency-Frequency-Monetary grid."""
    return rfms_ops.rfms_space(rfms_ops.rfms(load_transactions(spark, data_dir, RFMS_INPUT)))


RFMS_SPACE_SQL = "WITH " + TRANSACTIONS_SQL + """,
latest AS (SELECT max(start_time) AS as_of FROM tx),
c AS (SELECT CustomerId,
             floor((epoch(any_value(as_of)) - epoch(max(start_time))) / 86400) AS R,
             CAST(count(*) AS DOUBLE) AS F,
             CAST(coalesce(sum(CAST(Amount AS DECIMAL(38,10))), 0) AS DOUBLE) AS M,
             coalesce(stddev_samp(Amount), 0) AS S
      FROM tx, latest WHERE CustomerId IS NOT NULL GROUP BY CustomerId),
p AS (SELECT * FROM c WHERE R IS NOT NULL),
b AS (SELECT min(R) rl, max(R) rh, min(F) fl, max(F) fh, min(M) ml, max(M) mh FROM p),
g AS (SELECT
  CAST(CASE WHEN rh = rl THEN 1 ELSE least(floor((R - rl) / ((rh - rl) / 10)) + 1, 10) END AS INT) AS recency_bin,
  CAST(CASE WHEN fh = fl THEN 1 ELSE least(floor((F - fl) / ((fh - fl) / 10)) + 1, 10) END AS INT) AS frequency_bin,
  CAST(CASE WHEN mh = ml THEN 1 ELSE least(floor((M - ml) / ((mh - ml) / 10)) + 1, 10) END AS INT) AS monetary_bin,
  S FROM p, b)
SELECT recency_bin, frequency_bin, monetary_bin, count(*) AS n_customers, avg(S) AS avg_stability
FROM g GROUP BY ALL"""


def riskiest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred customers with the highest risk scores."""
    return rfms_ops.top_scores(load_labels(spark, data_dir), 100)


RISKIEST_CUSTOMERS_SQL = "WITH " + LABELS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY RiskScore DESC, CustomerId) AS INT) AS position,
       CustomerId, RiskScore, Recency, Frequency, Monetary, Stability
FROM labels WHERE RiskScore IS NOT NULL
ORDER BY RiskScore DESC, CustomerId LIMIT 100"""


def labelled_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions with their customer's RFMS values and risk label."""
    return load_labelled_transactions(spark, data_dir)


LABELLED_TRANSACTIONS_SQL = "WITH " + LABELLED_SQL + "\nSELECT * FROM labelled"


def label_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class balance of RiskLabel over labelled transactions, with running totals."""
    return profile.label_frequency(load_labelled_transactions(spark, data_dir), "RiskLabel")


LABEL_FREQUENCY_SQL = "WITH " + LABELLED_SQL + """,
c AS (SELECT RiskLabel, count(*) AS n FROM labelled GROUP BY RiskLabel)
SELECT RiskLabel, n, 100.0 * n / sum(n) OVER () AS percent,
       CAST(sum(n) OVER (ORDER BY n DESC, RiskLabel ROWS UNBOUNDED PRECEDING) AS BIGINT) AS cumulative_n,
       100.0 * sum(n) OVER (ORDER BY n DESC, RiskLabel ROWS UNBOUNDED PRECEDING) / sum(n) OVER () AS cumulative_percent
FROM c"""
