"""Exact global order without a single task: ranks and exact quantiles.

Spark runs a window without ``partitionBy`` in one task, which does not
survive a scale-up. Everything here instead works on *counts per distinct
value*:

1. Count rows per (group, value). Hot values collapse to one row here.
2. Range-partition those counts into ordered buckets with
   ``repartitionByRange`` (Spark's sampled range partitioner, the one behind
   a distributed sort) and record each row's bucket. The ranged table is
   written once, so every later branch sees the same buckets; the sampled
   bounds only balance the work and never change a result.
3. A running sum per (group, bucket) orders the values inside a bucket, and a
   small table of bucket totals supplies each bucket's offset. That table has
   at most buckets + groups rows.

The result is, for each distinct value, how many rows sort before it, which
gives average ranks (ties share the mean of their positions) and exact
linearly interpolated quantiles. The bucket count defaults to
``spark.sql.shuffle.partitions`` (merged by adaptive execution when ranges
are small), so it grows with the cluster and the data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.session import materialize


def range_buckets(df: DataFrame, cols: Sequence[str], buckets: int | None = None) -> DataFrame:
    """Range-partition ``df`` on ``cols`` and record each row's bucket.

    Without an explicit count the shuffle uses ``spark.sql.shuffle.partitions``
    and adaptive execution may merge small neighbouring ranges, so the number
    of buckets follows the data; merged buckets still cover contiguous ranges.
    """
    ranged = df.repartitionByRange(buckets, *cols) if buckets else df.repartitionByRange(*cols)
    return ranged.withColumn("_bucket", F.spark_partition_id())


def cumulative_counts(counts: DataFrame, value: str, count: str | Sequence[str] = "count",
                      groups: Sequence[str] = (), buckets: int | None = None,
                      few_groups: bool = True) -> DataFrame:
    """Add, per count column ``c``, ``c_before`` (sum of ``c`` over smaller
    values in the group) and ``c_total`` (its group sum).

    ``counts`` holds one row per distinct (groups, value); ``value`` may be
    any orderable column, a struct included. With a single count column the
    added columns are also called ``n_before`` and ``group_n``. ``few_groups``
    says the number of groups is small and fixed (a list of variables, two
    splits), so the bucket-offset table may be broadcast; otherwise adaptive
    execution chooses the join from its real size.
    """
    groups = list(groups)
    cols = [count] if isinstance(count, str) else list(count)
    ranged = materialize(range_buckets(counts, [*groups, value], buckets), "ordered_buckets")

    in_bucket = Window.partitionBy(*groups, "_bucket").orderBy(value).rowsBetween(
        Window.unboundedPreceding, -1)
    local = ranged.withColumns({f"_{c}_local": F.coalesce(F.sum(c).over(in_bucket), F.lit(0))
                                for c in cols})

    per_bucket = ranged.groupBy(*groups, "_bucket").agg(*[F.sum(c).alias(f"_{c}_bucket") for c in cols])
    by_bucket = Window.partitionBy(*groups).orderBy("_bucket")
    whole = Window.partitionBy(*groups)
    offsets = per_bucket.select(
        *groups, "_bucket",
        *[(F.sum(f"_{c}_bucket").over(by_bucket) - F.col(f"_{c}_bucket")).alias(f"_{c}_offset")
          for c in cols],
        *[F.sum(f"_{c}_bucket").over(whole).alias(f"{c}_total") for c in cols])

    out = (local.join(F.broadcast(offsets) if few_groups else offsets, [*groups, "_bucket"])
                .withColumns({f"{c}_before": F.col(f"_{c}_offset") + F.col(f"_{c}_local") for c in cols}))
    if len(cols) == 1:
        out = out.withColumns({"n_before": F.col(f"{cols[0]}_before"), "group_n": F.col(f"{cols[0]}_total")})
    return out.drop("_bucket", *[f"_{c}_{x}" for c in cols for x in ("local", "offset")])


def value_ranks(values: DataFrame, value: str, groups: Sequence[str] = (),
                buckets: int | None = None, few_groups: bool = True) -> DataFrame:
    """Average ranks of each distinct value, ascending and descending.

    Returns one row per distinct (groups, value) with ``n`` (its rows),
    ``rank_asc`` and ``rank_desc``; equal values share the mean of their
    positions and ``rank_desc = group_n + 1 - rank_asc``.
    """
    counts = values.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("n"))
    cum = cumulative_counts(counts, value, "n", groups, buckets, few_groups)
    rank_asc = F.col("n_before") + (F.col("n") + 1) / 2.0
    return cum.select(*groups, value, "n", "group_n",
                      rank_asc.alias("rank_asc"),
                      (F.col("group_n") + 1 - rank_asc).alias("rank_desc"))


def average_ranks(df: DataFrame, keys: Sequence[str], columns: Mapping[str, bool],
                  groups: Sequence[str] = (), buckets: int | None = None,
                  few_groups: bool = True) -> DataFrame:
    """Average rank of each row in several columns at once, in long form.

    ``columns`` maps a column name to ``True`` for ascending rank (smallest is
    1) or ``False`` for descending. Rows with a null in a ranked column get no
    rank for it. Returns (keys, groups, ``metric``, ``value``, ``rank``).

    All columns share one pass: the rows are unpivoted, ranked per
    (groups, metric), and joined back on the value. The join side with one
    row per distinct value is small or, when not, adaptive execution splits
    hot values of the long side.
    """
    keys, groups = list(keys), list(groups)
    long = df.unpivot([*keys, *groups], [F.col(c).cast("double").alias(c) for c in columns],
                      "metric", "value").where(F.col("value").isNotNull())
    ranks = value_ranks(long, "value", [*groups, "metric"], buckets,
                        few_groups=few_groups)
    ascending = [c for c, asc in columns.items() if asc]
    rank = F.when(F.col("metric").isin(*ascending), F.col("rank_asc")).otherwise(F.col("rank_desc"))
    ranks = ranks.select(*groups, "metric", "value", rank.alias("rank"))
    return long.join(ranks, [*groups, "metric", "value"])


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float],
                    groups: Sequence[str] = (), buckets: int | None = None,
                    few_groups: bool = True) -> DataFrame:
    """Exact quantiles with linear interpolation, one row per (groups, p).

    The p-quantile of n sorted values sits at position p(n-1) from 0; between
    two positions it interpolates linearly, as pandas and DuckDB do. Nulls are
    ignored. Returns (groups, ``p``, ``quantile``, ``n``). The bucketed running
    counts give the answer, for any number of groups and values.
    """
    groups = list(groups)
    counts = (df.where(F.col(value).isNotNull())
                .groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_n")))
    cum = cumulative_counts(counts, value, "_n", groups, buckets, few_groups)
    pos = F.col("p") * (F.col("group_n") - 1)
    lo_idx, hi_idx = F.floor(pos), F.ceil(pos)
    start, end = F.col("n_before"), F.col("n_before") + F.col("_n")
    hits = (cum.withColumn("p", F.explode(F.array(*[F.lit(float(p)) for p in probs])))
               .where((start <= hi_idx) & (end > lo_idx)))
    out = hits.groupBy(*groups, "p").agg(
        F.min(F.when((start <= lo_idx) & (lo_idx < end), F.col(value))).alias("_lo"),
        F.min(F.when((start <= hi_idx) & (hi_idx < end), F.col(value))).alias("_hi"),
        F.first("group_n").alias("n"),
        F.first(pos - lo_idx).alias("_frac"))
    quantile = F.col("_lo") + F.col("_frac") * (F.col("_hi") - F.col("_lo"))
    return out.select(*groups, "p", quantile.alias("quantile"), "n")
