"""Inputs shared by the jobs: the clean transaction view and the labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditlens.functions.timeparse import UTC_TIME_DUCKDB
from creditlens.operators import rfms as rfms_ops
from creditlens.session import materialize
from creditlens.sources.tables import read_table
from creditlens.sources.transactions import transactions


# Columns the customer measures read, and those the modelling table adds.
RFMS_INPUT = ["CustomerId", "Amount", "TransactionStartTime"]
LABELLED_INPUT = [*RFMS_INPUT, "ProviderId", "ProductId", "ProductCategory", "ChannelId",
                  "PricingStrategy", "FraudResult"]


def load_transactions(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Distinct transactions of the export with the UTC start time parsed.

    ``columns`` names what the job reads, so the deduplicating shuffle carries
    nothing more.
    """
    return transactions(read_table(spark, data_dir, "txn_history"), columns)


def load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer RFMS measures, RiskScore and RiskLabel."""
    return rfms_ops.customer_labels(load_transactions(spark, data_dir, RFMS_INPUT))


def load_labelled_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modelling table: transactions with their customer's label.

    The deduplicated transactions are written once as a stage table: both the
    customer measures and the final join read it, so the export is scanned
    and deduplicated a single time.
    """
    tx = materialize(load_transactions(spark, data_dir, LABELLED_INPUT), "transactions")
    return rfms_ops.labelled_transactions(tx, rfms_ops.customer_labels(tx))


# SQL cross-checks (DuckDB) start from these views of the same tables.
# tx: distinct transactions with the parsed UTC start time as start_time.
TRANSACTIONS_SQL = (
    "tx AS (SELECT * REPLACE (CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS Amount), "
    + UTC_TIME_DUCKDB.format(c="TransactionStartTime") + " AS start_time "
    "FROM (SELECT DISTINCT * FROM txn_history))"
)

# labels: customer RFMS measures, average ranks, RiskScore and RiskLabel.
LABELS_SQL = TRANSACTIONS_SQL + """,
latest AS (SELECT max(start_time) AS as_of FROM tx),
cust AS (
  SELECT CustomerId,
         CAST(floor((epoch(any_value(as_of)) - epoch(max(start_time))) / 86400) AS BIGINT) AS Recency,
         count(*) AS Frequency,
         CAST(coalesce(sum(CAST(Amount AS DECIMAL(38,10))), 0) AS DOUBLE) AS Monetary,
         round(coalesce(stddev_samp(Amount), 0), 4) AS Stability
  FROM tx, latest WHERE CustomerId IS NOT NULL GROUP BY CustomerId),
ranked AS (
  SELECT CustomerId,
         (rank() OVER (ORDER BY Recency) + (count(*) OVER (PARTITION BY Recency) - 1) / 2.0)
       + (rank() OVER (ORDER BY Frequency DESC) + (count(*) OVER (PARTITION BY Frequency) - 1) / 2.0)
       + (rank() OVER (ORDER BY Monetary DESC) + (count(*) OVER (PARTITION BY Monetary) - 1) / 2.0)
       + (rank() OVER (ORDER BY Stability DESC) + (count(*) OVER (PARTITION BY Stability) - 1) / 2.0)
         AS RiskScore
  FROM cust WHERE Recency IS NOT NULL),
med AS (SELECT quantile_cont(RiskScore, 0.5) AS m FROM ranked),
labels AS (
  SELECT c.CustomerId, c.Recency, c.Frequency, c.Monetary, c.Stability,
         CAST(r.RiskScore AS DOUBLE) AS RiskScore,
         CAST(CASE WHEN r.RiskScore > med.m THEN 1 ELSE 0 END AS INT) AS RiskLabel
  FROM cust c LEFT JOIN ranked r USING (CustomerId), med)"""

# labelled: the modelling table.
LABELLED_SQL = LABELS_SQL + """,
labelled AS (
  SELECT t.TransactionId, t.CustomerId, t.ProviderId, t.ProductId, t.ProductCategory, t.ChannelId,
         t.Amount,
         CASE t.PricingStrategy WHEN 0 THEN 'strat0' WHEN 1 THEN 'strat1' WHEN 2 THEN 'strat2'
              WHEN 4 THEN 'strat4' ELSE CAST(t.PricingStrategy AS VARCHAR) END AS PricingStrategy,
         t.FraudResult, l.Recency, l.Frequency, l.Monetary, l.Stability, l.RiskScore, l.RiskLabel
  FROM tx t JOIN labels l USING (CustomerId))"""
