"""Fixed schemas of the input tables and readers that apply them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TRANSACTION_COLUMNS = [
    ("TransactionId", T.StringType()),
    ("BatchId", T.StringType()),
    ("AccountId", T.StringType()),
    ("SubscriptionId", T.StringType()),
    ("CustomerId", T.StringType()),
    ("CurrencyCode", T.StringType()),
    ("CountryCode", T.IntegerType()),
    ("ProviderId", T.StringType()),
    ("ProductId", T.StringType()),
    ("ProductCategory", T.StringType()),
    ("ChannelId", T.StringType()),
    ("Amount", T.DoubleType()),
    ("Value", T.DoubleType()),
    ("TransactionStartTime", T.StringType()),
    ("PricingStrategy", T.IntegerType()),
    ("FraudResult", T.IntegerType()),
]

# The raw transaction export, with start times still as text.
TXN_HISTORY_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TRANSACTION_COLUMNS])

# Uploaded file lines: every cell as the client sent it, untyped.
UPLOAD_ROWS_SCHEMA = T.StructType(
    [T.StructField("file_id", T.LongType(), True), T.StructField("line_no", T.IntegerType(), True)]
    + [T.StructField(n, T.StringType(), True) for n, _ in TRANSACTION_COLUMNS])

UPLOAD_FILES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType(), True),
    T.StructField("file_name", T.StringType(), True),
    T.StructField("received_at", T.TimestampType(), True),
    T.StructField("content_type", T.StringType(), True),
])

BIN_BREAKS_SCHEMA = T.StructType([
    T.StructField("variable", T.StringType(), True),
    T.StructField("kind", T.StringType(), True),
    T.StructField("cut_points", T.ArrayType(T.DoubleType()), True),
    T.StructField("level_groups", T.ArrayType(T.StringType()), True),
])

SCHEMAS = {
    "txn_history": TXN_HISTORY_SCHEMA,
    "upload_rows": UPLOAD_ROWS_SCHEMA,
    "upload_files": UPLOAD_FILES_SCHEMA,
    "bin_breaks": BIN_BREAKS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_transactions_csv(spark: SparkSession, path: str,
                          null_tokens: tuple[str, ...] = ("NA", "")) -> DataFrame:
    """Read a headed transaction CSV with the export's schema.

    Text tokens such as ``NA`` are read as null, as a spreadsheet export
    would mean them, rather than turning a numeric column into text.
    """
    from pyspark.sql import functions as F

    text_schema = T.StructType([T.StructField(n, T.StringType(), True) for n, _ in TRANSACTION_COLUMNS])
    raw = spark.read.csv(path, header=True, schema=text_schema, enforceSchema=False,
                         ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    def typed(n, t):
        cell = F.col(n)
        if isinstance(t, T.StringType):
            return F.when(cell.isin(*null_tokens), None).otherwise(cell).alias(n)
        cell = F.trim(cell)
        return F.when(cell.isin(*null_tokens), None).otherwise(cell).try_cast(t).alias(n)

    cleaned = [typed(n, t) for n, t in TRANSACTION_COLUMNS]
    return raw.select(*cleaned)
