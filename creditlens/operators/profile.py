"""Exploratory profile of a transaction table, as DataFrames.

Every statistic is a distributive aggregate (partial results per task, merged
after one shuffle) or uses the exact ordering of
:mod:`creditlens.operators.ordered`; several columns share one scan by being
unpivoted into (variable, value) rows first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.functions import exact_sum
from creditlens.operators.ordered import exact_quantiles

MONEY_COLUMNS = ["Amount", "Value"]
NUMERIC_COLUMNS = ["Amount", "Value", "CountryCode", "PricingStrategy", "FraudResult"]
CATEGORY_COLUMNS = ["ProviderId", "ProductId", "ProductCategory", "ChannelId",
                    "PricingStrategy", "FraudResult"]


def long_values(df: DataFrame, columns: Sequence[str], key: str | None = None,
                as_type: str = "double") -> DataFrame:
    """Unpivot ``columns`` into (key, variable, value) rows, dropping nulls."""
    ids = [key] if key else []
    return (df.unpivot(ids, [F.col(c).cast(as_type).alias(c) for c in columns], "variable", "value")
              .where(F.col("value").isNotNull()))


def data_overview(spark: SparkSession, raw: DataFrame, key: str = "TransactionId") -> DataFrame:
    """One row per column: name, 1-based position and type, with table counts."""
    meta = spark.createDataFrame(
        [(f.name, i + 1, f.dataType.simpleString()) for i, f in enumerate(raw.schema.fields)],
        "column_name string, position int, data_type string")
    counts = raw.agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(key).alias("n_distinct"))
    return (meta.crossJoin(F.broadcast(counts))
                .withColumn("n_columns", F.lit(len(raw.columns)).cast("int")))


def summary_stats(tx: DataFrame, columns: Sequence[str] = MONEY_COLUMNS) -> DataFrame:
    """Centre, spread, shape and quartile range of each column's non-null values.

    Skewness and kurtosis carry the small-sample corrections that pandas
    applies (0 for a constant column; null below 3 and 4 values).
    """
    long = long_values(tx, columns)
    n = F.col("n")
    g1, g2 = F.col("_g1"), F.col("_g2")
    moments = long.groupBy("variable").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.var_samp("value").alias("variance"),
        (F.max("value") - F.min("value")).alias("value_range"),
        F.skewness("value").alias("_g1"), F.kurtosis("value").alias("_g2"))
    constant = F.col("value_range") == 0
    skew = (F.when(n < 3, F.lit(None)).when(constant, F.lit(0.0))
             .otherwise(g1 * F.sqrt(n * (n - 1)) / (n - 2)))
    kurt = (F.when(n < 4, F.lit(None)).when(constant, F.lit(0.0))
             .otherwise(((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3))))
    counts = long.groupBy("variable", "value").agg(F.count(F.lit(1)).alias("_c"))
    # Most frequent value, the smallest on ties: the largest (count, -value).
    mode = counts.groupBy("variable").agg(
        (-F.max(F.struct(F.col("_c"), (-F.col("value")).alias("v"))).getField("v")).alias("mode"))
    q = exact_quantiles(long, "value", [0.25, 0.5, 0.75], ["variable"])
    quart = q.groupBy("variable").agg(
        F.max(F.when(F.col("p") == 0.5, F.col("quantile"))).alias("median"),
        (F.max(F.when(F.col("p") == 0.75, F.col("quantile")))
         - F.max(F.when(F.col("p") == 0.25, F.col("quantile")))).alias("iqr"))
    return (moments.join(mode, "variable").join(quart, "variable")
                   .select("variable", "n", "mean", "median", "mode", "std", "variance",
                           "value_range", "iqr", skew.alias("skewness"), kurt.alias("kurtosis")))


def column_range(tx: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Minimum, maximum (as double) and null count of each numeric column."""
    aggs = []
    for c in columns:
        aggs += [F.min(F.col(c).cast("double")).alias(f"{c}__min"),
                 F.max(F.col(c).cast("double")).alias(f"{c}__max"),
                 F.count_if(F.col(c).isNull()).alias(f"{c}__null")]
    wide = tx.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("variable"), F.col(f"{c}__min").alias("min_value"),
                 F.col(f"{c}__max").alias("max_value"), F.col(f"{c}__null").alias("n_null"))
        for c in columns]))
    return wide.select(rows.alias("r")).select("r.*")


def histogram(tx: DataFrame, columns: Sequence[str] = MONEY_COLUMNS, bins: int = 10) -> DataFrame:
    """Equal-width bins between each column's min and max; empty bins included.

    A constant column widens its range by 0.5 each way; the maximum falls in
    the last bin.
    """
    long = long_values(tx, columns)
    ranges = long.groupBy("variable").agg(F.min("value").alias("_lo0"), F.max("value").alias("_hi0"))
    same = F.col("_lo0") == F.col("_hi0")
    ranges = ranges.select(
        "variable",
        F.when(same, F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
        F.when(same, F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / bins
    # Few variables, so the range table is small and fixed in size.
    binned = long.join(F.broadcast(ranges), "variable").select(
        "variable", F.least(F.floor((F.col("value") - F.col("_lo")) / width) + 1, F.lit(bins))
                     .cast("int").alias("bin"))
    counts = binned.groupBy("variable", "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = ranges.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    bin_lo = F.col("_lo") + (F.col("bin") - 1) * width
    bin_hi = F.col("_lo") + F.col("bin") * width
    return (grid.join(counts, ["variable", "bin"], "left")
                .select("variable", "bin", bin_lo.alias("bin_lo"), bin_hi.alias("bin_hi"),
                        ((bin_lo + bin_hi) / 2).alias("bin_center"),
                        F.coalesce(F.col("n"), F.lit(0)).alias("n")))


def box_fences(long: DataFrame) -> DataFrame:
    """Quartiles and 1.5 IQR fences per variable of a long (variable, value) table."""
    q = exact_quantiles(long, "value", [0.25, 0.5, 0.75], ["variable"])
    quart = q.groupBy("variable").agg(
        F.max(F.when(F.col("p") == 0.25, F.col("quantile"))).alias("q1"),
        F.max(F.when(F.col("p") == 0.5, F.col("quantile"))).alias("median"),
        F.max(F.when(F.col("p") == 0.75, F.col("quantile"))).alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    return quart.select("variable", "q1", "median", "q3", iqr.alias("iqr"),
                        (F.col("q1") - 1.5 * iqr).alias("lower_fence"),
                        (F.col("q3") + 1.5 * iqr).alias("upper_fence"))


def boxplot_stats(tx: DataFrame, columns: Sequence[str] = MONEY_COLUMNS) -> DataFrame:
    """Quartiles, fences, whisker ends and outlier counts per column."""
    long = long_values(tx, columns)
    fences = box_fences(long)
    lf, uf, v = F.col("lower_fence"), F.col("upper_fence"), F.col("value")
    ends = long.join(F.broadcast(fences.select("variable", "lower_fence", "upper_fence")),
                     "variable").groupBy("variable").agg(
        F.min(F.when(v >= lf, v)).alias("lower_whisker"),
        F.max(F.when(v <= uf, v)).alias("upper_whisker"),
        F.count_if((v < lf) | (v > uf)).alias("n_outliers"))
    return fences.join(ends, "variable").select(
        "variable", "q1", "median", "q3", "iqr", "lower_fence", "upper_fence",
        "lower_whisker", "upper_whisker", "n_outliers")


def iqr_outliers(tx: DataFrame, columns: Sequence[str] = MONEY_COLUMNS,
                 key: str = "TransactionId") -> DataFrame:
    """Rows whose value lies strictly outside its column's box-plot fences."""
    long = long_values(tx, columns, key)
    fences = box_fences(long_values(tx, columns)).select("variable", "lower_fence", "upper_fence")
    v = F.col("value")
    side = F.when(v < F.col("lower_fence"), "low").when(v > F.col("upper_fence"), "high")
    return (long.join(F.broadcast(fences), "variable")
                .select("variable", key, "value", side.alias("side"))
                .where(F.col("side").isNotNull()))


def category_counts(tx: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Rows per level (exact text) of each categorical column, most frequent first."""
    long = long_values(tx, columns, as_type="string").withColumnRenamed("value", "level")
    counts = long.groupBy("variable", "level").agg(F.count(F.lit(1)).alias("n"))
    # The window runs over one variable's distinct levels, never its rows.
    per_var = Window.partitionBy("variable")
    order = per_var.orderBy(F.col("n").desc(), F.col("level").asc())
    return counts.select("variable", "level", "n",
                         (F.col("n") / F.sum("n").over(per_var)).alias("share"),
                         F.row_number().over(order).cast("int").alias("rank"))


def missing_values(tx: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Nulls (and float NaN) per column, their share and the table total."""
    types = dict(tx.dtypes)

    def missing(c):
        cond = F.col(c).isNull()
        if types[c] in ("double", "float"):
            cond = cond | F.isnan(F.col(c))
        return F.count_if(cond)

    wide = tx.agg(F.count(F.lit(1)).alias("_n"), *[missing(c).alias(c) for c in columns])
    long = wide.unpivot(["_n"], list(columns), "column_name", "n_missing")
    total = Window.partitionBy()  # sixteen rows, one per column
    return long.select("column_name", "n_missing",
                       (F.col("n_missing") / F.col("_n")).alias("missing_share"),
                       F.sum("n_missing").over(total).alias("table_total"))


def smallest_keys(raw: DataFrame, key: str, n: int) -> DataFrame:
    """The ``n`` rows with the smallest distinct ``key`` (copies kept once).

    A distributed top-k finds the cut-off key: each task keeps its own best
    rows and only those reach the driver. The cut-off then becomes a filter
    that Parquet statistics can push down, so no full shuffle is needed.
    """
    fetch = n
    while True:
        keys = [r[0] for r in raw.select(key).where(F.col(key).isNotNull())
                                  .orderBy(key).limit(fetch).collect()]
        distinct = sorted(set(keys))
        if len(distinct) >= n or len(keys) < fetch:
            break
        fetch *= 4
    if not distinct:
        return raw.limit(0)
    cutoff = distinct[min(n, len(distinct)) - 1]
    return raw.where(F.col(key) <= F.lit(cutoff)).dropDuplicates([key])


def hourly_activity(tx: DataFrame, time: str = "start_time") -> DataFrame:
    """Transactions, customers, money and fraud per UTC hour, all 24 hours."""
    hourly = (tx.where(F.col(time).isNotNull())
                .groupBy(F.hour(time).alias("hour"))
                .agg(F.count(F.lit(1)).alias("n_transactions"),
                     F.count_distinct("CustomerId").alias("n_customers"),
                     exact_sum("Amount").alias("total_amount"),
                     F.count_if(F.col("FraudResult") == 1).alias("n_fraud")))
    hours = tx.sparkSession.range(24).select(F.col("id").cast("int").alias("hour"))
    return hours.join(hourly, "hour", "left").select(
        "hour", *[F.coalesce(F.col(c), F.lit(0)).cast(t).alias(c) for c, t in
                  [("n_transactions", "bigint"), ("n_customers", "bigint"),
                   ("total_amount", "double"), ("n_fraud", "bigint")]])


def approx_quantiles(tx: DataFrame, column: str, probs: Sequence[float],
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles (rank error about 1/accuracy), one row per p.

    ``percentile_approx`` keeps a mergeable summary per task, so the cost is
    one scan with a small buffer no matter how many rows there are.
    """
    arr = tx.agg(F.percentile_approx(column, list(probs), accuracy).alias("_q"))
    return arr.select(F.posexplode("_q").alias("_i", "amount")).select(
        F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("_i") + 1).alias("p"),
        "amount")


def approx_distinct(tx: DataFrame, group: str, column: str, lg_k: int = 14) -> DataFrame:
    """Exact row counts and a sketch estimate of distinct ``column`` per group.

    HyperLogLog sketches (DataSketches, 2^lg_k slots) are merged across tasks;
    below a few hundred values they hold every hashed value, so small counts
    are exact.
    """
    return (tx.where(F.col(group).isNotNull())
              .groupBy(group)
              .agg(F.count(F.lit(1)).alias("n_transactions"),
                   F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k)).alias("approx_customers")))


def label_frequency(df: DataFrame, label: str) -> DataFrame:
    """Rows per label value with percents and running totals, largest class first.

    The running window spans the label's distinct values (two for a binary
    label), never the rows.
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    order = Window.orderBy(F.col("n").desc(), F.col(label).asc()).rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy()
    return counts.select(
        label, "n", (100.0 * F.col("n") / F.sum("n").over(total)).alias("percent"),
        F.sum("n").over(order).alias("cumulative_n"),
        (100.0 * F.sum("n").over(order) / F.sum("n").over(total)).alias("cumulative_percent"))
