"""Transaction and customer features: calendar parts, aggregates, encodings, scaling."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions import exact_sum, recode_pricing, sample_std_or_zero

ONE_HOT_COLUMNS = ["ProviderId", "ProductId", "ProductCategory", "ChannelId", "PricingStrategy"]
DATE_PARTS = {"TransactionHour": F.hour, "TransactionDay": F.dayofmonth,
              "TransactionMonth": F.month, "TransactionYear": F.year}


def date_parts(df: DataFrame, time: str = "start_time") -> DataFrame:
    """Add hour (0-23), day of month, month and year of the UTC start time."""
    return df.withColumns({name: fn(F.col(time)).cast("int") for name, fn in DATE_PARTS.items()})


def customer_aggregates(tx: DataFrame, customer: str = "CustomerId",
                        extra_keys: Sequence[str] = ()) -> DataFrame:
    """Per customer (and extra keys): total, mean and sample std of Amount, and count.

    Partial aggregation runs inside each task before the shuffle, so a very
    active customer costs no more than any other key after the first stage.
    """
    return (tx.where(F.col(customer).isNotNull())
              .groupBy(customer, *extra_keys)
              .agg(exact_sum("Amount").alias("total_transaction_amount"),
                   F.avg("Amount").alias("average_transaction_amount"),
                   F.count(F.lit(1)).alias("transaction_count"),
                   sample_std_or_zero("Amount").alias("std_transaction_amount")))


def customer_month_aggregates(tx: DataFrame, time: str = "start_time") -> DataFrame:
    """Per customer and calendar month of the UTC start time: count and amounts."""
    dated = (tx.where(F.col(time).isNotNull())
               .withColumns({"TransactionYear": F.year(time), "TransactionMonth": F.month(time)}))
    agg = customer_aggregates(dated, extra_keys=["TransactionYear", "TransactionMonth"])
    return agg.select("CustomerId", "TransactionYear", "TransactionMonth", "transaction_count",
                      F.col("total_transaction_amount").alias("total_amount"),
                      F.col("average_transaction_amount").alias("average_amount"),
                      F.col("std_transaction_amount").alias("std_amount"))


def fit_levels(df: DataFrame, columns: Sequence[str] = ONE_HOT_COLUMNS) -> dict[str, list]:
    """Distinct non-null levels of each column, sorted in the column's own type.

    One aggregation over the unpivoted columns; only the level lists (bounded
    by the category domains) reach the driver, to name the output columns.
    """
    types = dict(df.dtypes)
    long = (df.unpivot([], [F.col(c).cast("string").alias(c) for c in columns], "variable", "level")
              .where(F.col("level").isNotNull())
              .groupBy("variable").agg(F.collect_set("level").alias("levels")))
    levels = {r.variable: r.levels for r in long.collect()}
    fitted = {}
    for c in columns:
        vals = levels.get(c, [])
        if types[c] in ("int", "bigint", "smallint", "tinyint"):
            fitted[c] = sorted(int(v) for v in vals)
        elif types[c] in ("double", "float"):
            fitted[c] = sorted(float(v) for v in vals)
        else:
            fitted[c] = sorted(vals)
    return fitted


def indicator_names(levels: dict[str, list], drop_first: bool = True) -> dict[str, list[tuple]]:
    """Output column name for each encoded level: ``{column}_{level}``.

    Characters other than letters, digits and ``_`` become ``_``, and a name
    that equals an earlier one ignoring case (``airtime`` and ``AIRTIME``)
    gets a numeric suffix, because Spark column names are case-insensitive.
    """
    seen: set[str] = set()
    names: dict[str, list[tuple]] = {}
    for c, vals in levels.items():
        names[c] = []
        for v in (vals[1:] if drop_first else vals):
            base = re.sub(r"[^0-9A-Za-z_]", "_", f"{c}_{v}")
            name, k = base, 1
            while name.lower() in seen:
                k += 1
                name = f"{base}_{k}"
            seen.add(name.lower())
            names[c].append((v, name))
    return names


def one_hot(df: DataFrame, levels: dict[str, list], drop_first: bool = True) -> DataFrame:
    """Replace each column with 0/1 indicator columns, one per level.

    The first level of each column is dropped; null and unseen levels encode
    as all zeros. It is one projection, fused into the scan's generated code.
    """
    out = df
    for c, pairs in indicator_names(levels, drop_first).items():
        out = out.withColumns({name: F.coalesce(F.col(c) == F.lit(v), F.lit(False)).cast("int")
                               for v, name in pairs}).drop(c)
    return out


def minmax_scale(df: DataFrame, columns: Sequence[str], key: str = "TransactionId") -> DataFrame:
    """Scale each column to [0, 1] by its min and max; 0 for a constant column."""
    stats = df.agg(*[F.min(c).alias(f"{c}__lo") for c in columns],
                   *[F.max(c).alias(f"{c}__hi") for c in columns])
    joined = df.crossJoin(F.broadcast(stats))  # one row of statistics
    scaled = {}
    for c in columns:
        lo, hi = F.col(f"{c}__lo"), F.col(f"{c}__hi")
        scaled[f"{c}_scaled"] = F.when(F.col(c).isNull(), None).when(hi == lo, 0.0).otherwise(
            (F.col(c) - lo) / (hi - lo))
    return joined.select(key, *[e.alias(n) for n, e in scaled.items()])


def standardize(df: DataFrame, columns: Sequence[str], key: str = "TransactionId") -> DataFrame:
    """Standardise each column by its mean and population std; 0 when std is 0."""
    stats = df.agg(*[F.avg(c).alias(f"{c}__m") for c in columns],
                   *[F.stddev_pop(c).alias(f"{c}__s") for c in columns])
    joined = df.crossJoin(F.broadcast(stats))  # one row of statistics
    z = {}
    for c in columns:
        m, s = F.col(f"{c}__m"), F.col(f"{c}__s")
        z[f"{c}_z"] = F.when(F.col(c).isNull(), None).when(s == 0, 0.0).otherwise((F.col(c) - m) / s)
    return joined.select(key, *[e.alias(n) for n, e in z.items()])


def pricing_levels(df: DataFrame, key: str = "TransactionId") -> DataFrame:
    """The stored pricing code and its named level."""
    return df.select(key, "PricingStrategy", recode_pricing("PricingStrategy").alias("pricing_level"))


# Columns the prepared export leaves out: ids, constant-like columns and Value.
EXPORT_DROPPED = ["TransactionId", "BatchId", "AccountId", "SubscriptionId", "CurrencyCode",
                  "CountryCode", "Value"]
PREPARED_COLUMNS = ["CustomerId", "ProviderId", "ProductId", "ProductCategory", "ChannelId", "Amount",
                    "TransactionStartTime", "PricingStrategy", "FraudResult", *DATE_PARTS]


def prepared(tx: DataFrame, time: str = "start_time") -> DataFrame:
    """Transactions less the dropped columns, with the UTC time and its four parts."""
    return (date_parts(tx, time)
            .withColumn("TransactionStartTime", F.col(time))
            .select(*PREPARED_COLUMNS))


def customer_history(tx: DataFrame) -> DataFrame:
    """What was known of each transaction's customer before it.

    ``tx`` has one row per transaction, without nulls in CustomerId, Amount and
    TransactionStartTime. Only strictly earlier transactions of the customer
    count, so those at one instant have equal values.

    One customer may hold a large part of all rows, so no window spans a
    customer: a window covers one customer's day, and the totals of the days
    before come from a table with one row per customer and day.
    """
    amount = F.col("Amount").cast("decimal(19,6)")
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("TransactionStartTime"))
    tx = tx.select("TransactionId", "CustomerId", "TransactionStartTime", F.to_date("TransactionStartTime").alias("_day"), micros.alias("_at"),
                   amount.alias("_x"), (amount * amount).alias("_xx"))
    sums = {"n": F.count("_x"), "s": F.sum("_x"), "q": F.sum("_xx"), "t": F.max("TransactionStartTime")}
    days = tx.groupBy("CustomerId", "_day").agg(*[total.alias(name) for name, total in sums.items()])
    past = Window.partitionBy("CustomerId").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select("CustomerId", "_day", F.sum("n").over(past).alias("n0"), F.sum("s").over(past).alias("s0"),
                         F.sum("q").over(past).alias("q0"), F.max("t").over(past).alias("t0"))
    today = Window.partitionBy("CustomerId", "_day").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    rows = tx.select("*", *[total.over(today).alias(f"{name}1") for name, total in sums.items()]).join(before, ["CustomerId", "_day"])

    n, s, q = (F.coalesce(F.col(f"{name}0"), F.lit(0)) + F.coalesce(F.col(f"{name}1"), F.lit(0)) for name in "nsq")
    rows = rows.select("TransactionId", "CustomerId", "TransactionStartTime", n.alias("n"), s.cast("decimal(38,6)").alias("s"),
                       q.cast("decimal(38,12)").alias("q"), F.coalesce("t1", "t0").alias("last"))
    # n times the squared deviations: exact in decimals, in doubles where those run out of digits.
    exact = F.expr("try_subtract(try_multiply(q, cast(n as decimal(20,0))), try_multiply(s, s))").cast("double")
    spread = F.coalesce(exact, F.greatest(F.expr("n * cast(q as double) - cast(s as double) * cast(s as double)"), F.lit(0.0)))
    n, total = F.col("n"), F.col("s").cast("double")
    return rows.select(
        "TransactionId", "CustomerId", "TransactionStartTime", n.alias("prior_count"), total.alias("prior_total"),
        F.when(n > 0, total / n).alias("prior_average"),
        F.round(F.when(n > 1, F.sqrt(spread / n / (n - 1))).otherwise(0.0), 4).alias("prior_std"),
        F.timestamp_diff("DAY", F.col("last"), F.col("TransactionStartTime")).alias("days_since_last"))
