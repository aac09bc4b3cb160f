"""The transaction export: one clean row per transaction, ingest and quarantine.

Copies of a transaction (rows with the same ``TransactionId``) are identical,
so the distinct rows of any projection that keeps the key are exactly one row
per transaction. A job therefore deduplicates only the columns it reads: one
hash aggregation (no sort) whose shuffle spreads evenly on the key, however
skewed customers are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.functions import nan_to_null, utc_time
from creditlens.sources.tables import TRANSACTION_COLUMNS

KEY = "TransactionId"
TIME_TEXT = "TransactionStartTime"
# Parsed UTC start time carried next to the stored text.
START_TIME = "start_time"

# Reasons a transaction is held back from the clean table, checked in order.
QUARANTINE_CHECKS = ("CustomerId", "Amount", "TransactionStartTime")


def distinct_transactions(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per TransactionId, keeping ``columns`` (all by default)."""
    cols = list(dict.fromkeys([KEY, *columns])) if columns else raw.columns
    return raw.select(*cols).distinct()


def with_start_time(df: DataFrame, text_col: str = TIME_TEXT, out_col: str = START_TIME) -> DataFrame:
    """Add the parsed UTC start time next to the stored text."""
    return df.withColumn(out_col, utc_time(F.col(text_col)))


def transactions(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct transactions with ``start_time`` parsed and float NaN read as null.

    ``columns`` limits the rows to what a job reads (the key is always kept).
    """
    tx = distinct_transactions(raw, columns)
    if TIME_TEXT in tx.columns:
        tx = with_start_time(tx)
    return tx.withColumns({c: nan_to_null(c) for c in ("Amount", "Value") if c in tx.columns})


def quarantine_reason() -> F.Column:
    """The first failing check, or null when the row is valid."""
    return (F.when(F.col("CustomerId").isNull(), F.lit("CustomerId"))
             .when(F.col("Amount").isNull(), F.lit("Amount"))
             .when(F.col(START_TIME).isNull(), F.lit("TransactionStartTime")))


def checked_transactions(raw: DataFrame) -> DataFrame:
    """Distinct transactions as stored, with ``start_time`` and the reason to
    hold a row back (null for a valid one)."""
    return with_start_time(distinct_transactions(raw)).withColumn("reason", quarantine_reason())


def clean_table(checked: DataFrame) -> DataFrame:
    """Valid rows in the export's column order, start time typed as UTC."""
    cols = [F.col(START_TIME).alias(TIME_TEXT) if n == TIME_TEXT else F.col(n)
            for n, _ in TRANSACTION_COLUMNS]
    return checked.where(F.col("reason").isNull()).select(*cols)


def quarantine_table(checked: DataFrame) -> DataFrame:
    """Rejected transactions: all columns as stored, and the reason."""
    return checked.where(F.col("reason").isNotNull()).select(*[n for n, _ in TRANSACTION_COLUMNS], "reason")


def repeated_transactions(raw: DataFrame) -> DataFrame:
    """Transaction ids stored more than once, with copy and distinct-version counts.

    Grouping by the key alone keeps the hot customer's rows spread out. A
    version is the whole row as one struct, so nulls compare equal.
    """
    version = F.struct(*[F.col(n) for n, _ in TRANSACTION_COLUMNS])
    return (raw.groupBy(KEY)
               .agg(F.count(F.lit(1)).alias("n_copies"),
                    F.count_distinct(version).alias("n_distinct_versions"))
               .where(F.col("n_copies") > 1))
