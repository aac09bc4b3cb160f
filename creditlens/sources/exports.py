"""Writers for the files the jobs hand to each other, and their reader."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Cells keep their white space, and quotes are doubled inside a quoted cell.
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

#: Rows in one CSV file at most. One task reads a file whole, so files must not grow with the export.
ROWS_PER_FILE = 200_000

# How the reader names a missing cell to itself; an empty text is quoted in the
# file, a null is not, and no cell can hold this text.
MISSING_CELL = "\x00missing"


def write_csv(df: DataFrame, path: str) -> str:
    """Write a headed CSV folder, in files of limited length, and return its path."""
    df.write.options(**CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read what :func:`write_csv` wrote, every cell as it was.

    Cells may hold line breaks, so a file is read by one task; the writer
    bounds the rows of each.
    """
    return spark.read.schema(schema).options(**CSV_OPTIONS, emptyValue="", nullValue=MISSING_CELL, multiLine=True).csv(path)


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Write a Parquet folder, optionally partitioned into sub-folders by columns."""
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
