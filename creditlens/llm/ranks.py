"""Running totals per key that no single task has to compute alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of one key that one task orders together, on average.
BUCKET_ROWS = 5_000


def running_total(rows: DataFrame, keys: list[str], value: Column, order: list[str], name: str) -> DataFrame:
    """Add ``name``: the total of ``value`` over the rows of the same keys that come before.

    The order is that of a hash of ``order``, then ``order`` itself: fixed for
    the same rows, and cut into buckets of bounded size however many rows a key
    has. ``rows`` is read three times, so it should be a written table. Keys
    must not be null.
    """
    buckets = rows.count() // BUCKET_ROWS + 1
    rows = rows.withColumns({"bucket_": F.pmod(F.xxhash64(*order), F.lit(buckets)), "value_": value.cast("long")})
    before = lambda *by: Window.partitionBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(*keys, "bucket_").agg(F.sum("value_").alias("all_"))
              .select(*keys, "bucket_", F.coalesce(F.sum("all_").over(before(*keys).orderBy("bucket_")), F.lit(0)).alias("start_")))
    inside = F.coalesce(F.sum("value_").over(before(*keys, "bucket_").orderBy(*order)), F.lit(0))
    return (rows.withColumn("inside_", inside).join(starts, [*keys, "bucket_"])
            .withColumn(name, F.col("start_") + F.col("inside_")).drop("bucket_", "value_", "start_", "inside_"))
