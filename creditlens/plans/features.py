"""Feature preparation, ingest and export jobs.

Jobs that write files put them in a fresh folder under the session's shared
work folder (``spark.checkpoint.dir``) and return the written rows read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.operators import features
from creditlens.plans.common import RFMS_INPUT, TRANSACTIONS_SQL, load_transactions
from creditlens.session import fresh_dir, materialize
from creditlens.sources import exports
from creditlens.sources.tables import TXN_HISTORY_SCHEMA, read_table
from creditlens.sources.transactions import checked_transactions, clean_table, distinct_transactions, quarantine_table


def customer_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: total, mean and std of amounts, and transaction count."""
    return features.customer_aggregates(load_transactions(spark, data_dir, ["CustomerId", "Amount"]))


CUSTOMER_AGGREGATES_SQL = "WITH " + TRANSACTIONS_SQL + """
SELECT CustomerId, CAST(coalesce(sum(CAST(Amount AS DECIMAL(38,10))), 0) AS DOUBLE) AS total_transaction_amount,
       avg(Amount) AS average_transaction_amount, count(*) AS transaction_count,
       coalesce(stddev_samp(Amount), 0) AS std_transaction_amount
FROM tx WHERE CustomerId IS NOT NULL GROUP BY CustomerId"""


def customer_month_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer and calendar month: count, total, mean and spread of amounts."""
    return features.customer_month_aggregates(load_transactions(spark, data_dir, RFMS_INPUT))


CUSTOMER_MONTH_AGGREGATES_SQL = "WITH " + TRANSACTIONS_SQL + """
SELECT CustomerId, CAST(year(start_time) AS INT) AS TransactionYear, CAST(month(start_time) AS INT) AS TransactionMonth,
       count(*) AS transaction_count,
       CAST(coalesce(sum(CAST(Amount AS DECIMAL(38,10))), 0) AS DOUBLE) AS total_amount,
       avg(Amount) AS average_amount, coalesce(stddev_samp(Amount), 0) AS std_amount
FROM tx WHERE CustomerId IS NOT NULL AND start_time IS NOT NULL GROUP BY ALL"""


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount and Value of every transaction scaled to [0, 1]."""
    return features.minmax_scale(load_transactions(spark, data_dir, ["Amount", "Value"]), ["Amount", "Value"])


MINMAX_SCALE_SQL = "WITH " + TRANSACTIONS_SQL + """,
s AS (SELECT min(Amount) al, max(Amount) ah, min(Value) vl, max(Value) vh FROM tx)
SELECT TransactionId,
       CASE WHEN Amount IS NULL THEN NULL WHEN ah = al THEN 0.0 ELSE (Amount - al) / (ah - al) END AS Amount_scaled,
       CASE WHEN Value IS NULL THEN NULL WHEN vh = vl THEN 0.0 ELSE (Value - vl) / (vh - vl) END AS Value_scaled
FROM tx, s"""


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount and Value of every transaction standardised to mean 0, std 1."""
    return features.standardize(load_transactions(spark, data_dir, ["Amount", "Value"]), ["Amount", "Value"])


STANDARDIZE_SQL = "WITH " + TRANSACTIONS_SQL + """,
s AS (SELECT avg(Amount) am, stddev_pop(Amount) asd, avg(Value) vm, stddev_pop(Value) vsd FROM tx)
SELECT TransactionId,
       CASE WHEN Amount IS NULL THEN NULL WHEN asd = 0 THEN 0.0 ELSE (Amount - am) / asd END AS Amount_z,
       CASE WHEN Value IS NULL THEN NULL WHEN vsd = 0 THEN 0.0 ELSE (Value - vm) / vsd END AS Value_z
FROM tx, s"""


def recode_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pricing codes mapped to their named levels."""
    return features.pricing_levels(load_transactions(spark, data_dir, ["PricingStrategy"]))


RECODE_PRICING_SQL = "WITH " + TRANSACTIONS_SQL + """
SELECT TransactionId, PricingStrategy,
       CASE PricingStrategy WHEN 0 THEN 'strat0' WHEN 1 THEN 'strat1' WHEN 2 THEN 'strat2' WHEN 4 THEN 'strat4'
            ELSE CAST(PricingStrategy AS VARCHAR) END AS pricing_level FROM tx"""


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions with five categoricals replaced by 0/1 level columns."""
    tx = materialize(load_transactions(spark, data_dir).drop("start_time"), "one_hot_input")
    return features.one_hot(tx, features.fit_levels(tx))


def transactions_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the export with its schema, type and validate rows, drop repeats,
    quarantine bad rows and write the clean table (returned as written).

    The checked rows are staged once, so the export is read and deduplicated
    a single time for both outputs.
    """
    checked = materialize(checked_transactions(read_table(spark, data_dir, "txn_history")), "checked_transactions")
    out = fresh_dir(spark, "transactions_ingest")
    exports.write_parquet(clean_table(checked), os.path.join(out, "clean"))
    exports.write_parquet(quarantine_table(checked), os.path.join(out, "quarantine"))
    return spark.read.parquet(os.path.join(out, "clean"))


TRANSACTIONS_INGEST_SQL = "WITH " + TRANSACTIONS_SQL + """
SELECT TransactionId, BatchId, AccountId, SubscriptionId, CustomerId, CurrencyCode, CountryCode, ProviderId,
       ProductId, ProductCategory, ChannelId, Amount, Value, start_time AS TransactionStartTime,
       PricingStrategy, FraudResult
FROM tx WHERE CustomerId IS NOT NULL AND Amount IS NOT NULL AND start_time IS NOT NULL"""


def transaction_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions that ingest rejects, with the first failing check."""
    checked = checked_transactions(read_table(spark, data_dir, "txn_history"))
    return quarantine_table(checked).select("TransactionId", "CustomerId", "Amount", "TransactionStartTime", "reason")


def csv_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the transaction export as headed CSV files and read it back from
    them with its fixed schema, without its repeats; no cell changes on the way."""
    path = exports.write_csv(read_table(spark, data_dir, "txn_history"), fresh_dir(spark, "transactions_csv"))
    return distinct_transactions(exports.read_csv(spark, path, TXN_HISTORY_SCHEMA))


CSV_EXPORT_INGEST_SQL = "SELECT DISTINCT * FROM txn_history"


def customer_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction's customer as it was known just before: how many earlier
    transactions, for how much, and how long ago the latest."""
    checked = checked_transactions(read_table(spark, data_dir, "txn_history"))
    return features.customer_history(materialize(clean_table(checked), "clean_transactions"))


CUSTOMER_HISTORY_FEATURES_SQL = "WITH " + TRANSACTIONS_SQL + """,
t AS (SELECT TransactionId, CustomerId, Amount, start_time FROM tx
      WHERE CustomerId IS NOT NULL AND Amount IS NOT NULL AND start_time IS NOT NULL),
h AS (SELECT TransactionId, CustomerId, start_time, count(*) OVER w AS n, sum(CAST(Amount AS DECIMAL(38,10))) OVER w AS s,
             avg(Amount) OVER w AS a, stddev_samp(Amount) OVER w AS d, max(start_time) OVER w AS last
      FROM t WINDOW w AS (PARTITION BY CustomerId ORDER BY start_time
                          RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING))
SELECT TransactionId, CustomerId, start_time AS TransactionStartTime, n AS prior_count,
       CAST(coalesce(s, 0) AS DOUBLE) AS prior_total, a AS prior_average, round(coalesce(d, 0), 4) AS prior_std,
       CAST(floor((epoch(start_time) - epoch(last)) / 86400) AS BIGINT) AS days_since_last FROM h"""


TRANSACTION_QUARANTINE_SQL = "WITH " + TRANSACTIONS_SQL + """
SELECT TransactionId, CustomerId, Amount, TransactionStartTime,
       CASE WHEN CustomerId IS NULL THEN 'CustomerId' WHEN Amount IS NULL THEN 'Amount'
            ELSE 'TransactionStartTime' END AS reason
FROM tx WHERE CustomerId IS NULL OR Amount IS NULL OR start_time IS NULL"""


def prepared_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the prepared transaction file as a headed CSV folder; return its rows."""
    rows = features.prepared(load_transactions(spark, data_dir))
    path = fresh_dir(spark, "prepared_export")
    out = exports.write_parquet(rows, os.path.join(path, "table"))
    exports.write_csv(spark.read.parquet(out), os.path.join(path, "csv"))
    return spark.read.parquet(out)


PREPARED_EXPORT_SQL = "WITH " + TRANSACTIONS_SQL + """
SELECT CustomerId, ProviderId, ProductId, ProductCategory, ChannelId, Amount, start_time AS TransactionStartTime,
       PricingStrategy, FraudResult, CAST(hour(start_time) AS INT) AS TransactionHour,
       CAST(day(start_time) AS INT) AS TransactionDay, CAST(month(start_time) AS INT) AS TransactionMonth,
       CAST(year(start_time) AS INT) AS TransactionYear FROM tx"""


def feature_engineering_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature preparation job: customer aggregates, calendar parts, one-hot
    encoding of five categoricals, and a CSV export of the encoded rows.

    The customer aggregates are written next to the export; the returned
    DataFrame is the encoded file as written.
    """
    tx = materialize(load_transactions(spark, data_dir), "feature_input")
    path = fresh_dir(spark, "feature_engineering")
    exports.write_parquet(features.customer_aggregates(tx), os.path.join(path, "customer_aggregates"))
    prepared = features.prepared(tx)
    encoded = features.one_hot(prepared, features.fit_levels(prepared))
    exports.write_csv(encoded, os.path.join(path, "encoded_csv"))
    return exports.read_csv(spark, os.path.join(path, "encoded_csv"), encoded.schema)
