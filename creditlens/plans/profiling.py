"""Exploratory profile of the raw transaction export.

Each job takes a session and the folder holding the input tables and returns
a DataFrame; ``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.operators import profile
from creditlens.plans.common import TRANSACTIONS_SQL, load_transactions
from creditlens.session import materialize
from creditlens.sources.tables import TRANSACTION_COLUMNS, read_table, table_path
from creditlens.sources.transactions import START_TIME, TIME_TEXT, repeated_transactions as repeats


def data_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape of the raw export as stored: each column's position and type, with row counts."""
    return profile.data_overview(spark, spark.read.parquet(table_path(data_dir, "txn_history")))


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median, mode, spread, shape and IQR of Amount and Value."""
    return profile.summary_stats(load_transactions(spark, data_dir, profile.MONEY_COLUMNS))


_MONEY_LONG_SQL = TRANSACTIONS_SQL + """,
long AS (SELECT 'Amount' AS variable, Amount AS value FROM tx WHERE Amount IS NOT NULL
         UNION ALL SELECT 'Value', Value FROM tx WHERE Value IS NOT NULL)"""

SUMMARY_STATS_SQL = "WITH " + _MONEY_LONG_SQL + """,
m AS (SELECT variable, count(*) AS n, avg(value) AS mean, quantile_cont(value, 0.5) AS median,
             stddev_samp(value) AS std, var_samp(value) AS variance,
             max(value) - min(value) AS value_range,
             quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr,
             skewness(value) AS sk, kurtosis(value) AS ku
      FROM long GROUP BY variable),
c AS (SELECT variable, value, count(*) AS k FROM long GROUP BY variable, value),
mo AS (SELECT variable, arg_min(value, (-k, value)) AS mode FROM c GROUP BY variable)
SELECT m.variable, n, mean, median, mode, std, variance, value_range, iqr,
       CASE WHEN n < 3 THEN NULL WHEN value_range = 0 THEN 0.0 ELSE sk END AS skewness,
       CASE WHEN n < 4 THEN NULL WHEN value_range = 0 THEN 0.0 ELSE ku END AS kurtosis
FROM m JOIN mo USING (variable)"""


def column_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, maximum and null count of each numeric column."""
    return profile.column_range(load_transactions(spark, data_dir, profile.NUMERIC_COLUMNS))


COLUMN_RANGE_SQL = "WITH " + TRANSACTIONS_SQL + """
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS variable, CAST(min({c}) AS DOUBLE) AS min_value, CAST(max({c}) AS DOUBLE) AS max_value, "
    f"CAST(count(*) - count({c}) AS BIGINT) AS n_null FROM tx"
    for c in profile.NUMERIC_COLUMNS)


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width bins of Amount and Value, empty bins included."""
    return profile.histogram(load_transactions(spark, data_dir, profile.MONEY_COLUMNS))


HISTOGRAM_SQL = "WITH " + _MONEY_LONG_SQL + """,
r0 AS (SELECT variable, min(value) AS lo0, max(value) AS hi0 FROM long GROUP BY variable),
r AS (SELECT variable, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM r0),
b AS (SELECT l.variable, CAST(least(floor((value - lo) / ((hi - lo) / 10)) + 1, 10) AS INT) AS bin
      FROM long l JOIN r USING (variable)),
c AS (SELECT variable, bin, count(*) AS n FROM b GROUP BY ALL),
g AS (SELECT variable, lo, hi, CAST(bin AS INT) AS bin FROM r, range(1, 11) t(bin))
SELECT g.variable, g.bin, lo + (g.bin - 1) * ((hi - lo) / 10) AS bin_lo, lo + g.bin * ((hi - lo) / 10) AS bin_hi,
       ((lo + (g.bin - 1) * ((hi - lo) / 10)) + (lo + g.bin * ((hi - lo) / 10))) / 2 AS bin_center,
       CAST(coalesce(n, 0) AS BIGINT) AS n
FROM g LEFT JOIN c USING (variable, bin)"""


def boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, fences, whiskers and outlier counts of Amount and Value."""
    return profile.boxplot_stats(load_transactions(spark, data_dir, profile.MONEY_COLUMNS))


_FENCES_SQL = _MONEY_LONG_SQL + """,
q AS (SELECT variable, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM long GROUP BY variable),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)"""

BOXPLOT_STATS_SQL = "WITH " + _FENCES_SQL + """
SELECT f.variable, q1, median, q3, iqr, lower_fence, upper_fence,
       min(value) FILTER (WHERE value >= lower_fence) AS lower_whisker,
       max(value) FILTER (WHERE value <= upper_fence) AS upper_whisker,
       count(*) FILTER (WHERE value < lower_fence OR value > upper_fence) AS n_outliers
FROM f JOIN long USING (variable) GROUP BY ALL"""


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions whose Amount or Value lies outside the box-plot fences."""
    return profile.iqr_outliers(load_transactions(spark, data_dir, profile.MONEY_COLUMNS))


IQR_OUTLIERS_SQL = "WITH " + _FENCES_SQL + """,
kl AS (SELECT TransactionId, 'Amount' AS variable, Amount AS value FROM tx WHERE Amount IS NOT NULL
       UNION ALL SELECT TransactionId, 'Value', Value FROM tx WHERE Value IS NOT NULL)
SELECT variable, TransactionId, value, CASE WHEN value < lower_fence THEN 'low' ELSE 'high' END AS side
FROM kl JOIN f USING (variable) WHERE value < lower_fence OR value > upper_fence"""


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions per level of the six categorical columns, most frequent first."""
    return profile.category_counts(load_transactions(spark, data_dir, profile.CATEGORY_COLUMNS))


CATEGORY_COUNTS_SQL = "WITH " + TRANSACTIONS_SQL + """,
long AS (""" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS variable, CAST({c} AS VARCHAR) AS level FROM tx WHERE {c} IS NOT NULL"
    for c in profile.CATEGORY_COLUMNS) + """),
c AS (SELECT variable, level, count(*) AS n FROM long GROUP BY ALL)
SELECT variable, level, n, n / sum(n) OVER (PARTITION BY variable) AS share,
       CAST(row_number() OVER (PARTITION BY variable ORDER BY n DESC, level) AS INT) AS rank
FROM c"""


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the export, with the table total."""
    tx = read_table(spark, data_dir, "txn_history").distinct()
    return profile.missing_values(tx, [n for n, _ in TRANSACTION_COLUMNS])


MISSING_VALUES_SQL = """WITH t AS (SELECT DISTINCT * FROM txn_history),
m AS (""" + "\nUNION ALL ".join(
    f"SELECT '{n}' AS column_name, count(*) FILTER (WHERE {n} IS NULL"
    + (f" OR isnan({n})" if n in ("Amount", "Value") else "") + ") AS n_missing, count(*) AS total FROM t"
    for n, _ in TRANSACTION_COLUMNS) + """)
SELECT column_name, n_missing, n_missing / total AS missing_share,
       CAST(sum(n_missing) OVER () AS BIGINT) AS table_total FROM m"""


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five transactions by TransactionId, stored values."""
    return profile.smallest_keys(read_table(spark, data_dir, "txn_history"), "TransactionId", 5)


PREVIEW_SQL = """SELECT DISTINCT * FROM txn_history
WHERE TransactionId IN (SELECT DISTINCT TransactionId FROM txn_history ORDER BY TransactionId LIMIT 5)"""


def repeated_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids stored more than once, with their copy counts."""
    return repeats(read_table(spark, data_dir, "txn_history"))


REPEATED_TRANSACTIONS_SQL = """SELECT TransactionId, count(*) AS n_copies,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM txn_history t2
              WHERE t2.TransactionId = t.TransactionId)) AS BIGINT) AS n_distinct_versions
FROM txn_history t GROUP BY TransactionId HAVING count(*) > 1"""


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start-time text of each transaction, its UTC timestamp and whether it parsed."""
    tx = load_transactions(spark, data_dir, [TIME_TEXT])
    return tx.select("TransactionId", F.col(TIME_TEXT).alias("start_text"),
                     F.col(START_TIME).alias("start_time"),
                     F.col(START_TIME).isNotNull().alias("parsed"))


PARSE_TIMESTAMP_SQL = "WITH " + TRANSACTIONS_SQL + """
SELECT TransactionId, TransactionStartTime AS start_text, start_time, start_time IS NOT NULL AS parsed FROM tx"""


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour, day, month and year of each transaction's UTC start time."""
    from creditlens.operators.features import DATE_PARTS, date_parts as add_parts

    return add_parts(load_transactions(spark, data_dir, [TIME_TEXT])).select("TransactionId", *DATE_PARTS)


DATE_PARTS_SQL = "WITH " + TRANSACTIONS_SQL + """
SELECT TransactionId, CAST(hour(start_time) AS INT) AS TransactionHour, CAST(day(start_time) AS INT) AS TransactionDay,
       CAST(month(start_time) AS INT) AS TransactionMonth, CAST(year(start_time) AS INT) AS TransactionYear FROM tx"""


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions, customers, money and fraud per UTC hour of day."""
    return profile.hourly_activity(load_transactions(spark, data_dir, ["CustomerId", "Amount", "FraudResult", TIME_TEXT]))


HOURLY_ACTIVITY_SQL = "WITH " + TRANSACTIONS_SQL + """,
h AS (SELECT hour(start_time) AS hour, count(*) AS n_transactions, count(DISTINCT CustomerId) AS n_customers,
             CAST(coalesce(sum(CAST(Amount AS DECIMAL(38,10))), 0) AS DOUBLE) AS total_amount,
             count(*) FILTER (WHERE FraudResult = 1) AS n_fraud
      FROM tx WHERE start_time IS NOT NULL GROUP BY ALL)
SELECT CAST(g.hour AS INT) AS hour, CAST(coalesce(n_transactions, 0) AS BIGINT) AS n_transactions,
       CAST(coalesce(n_customers, 0) AS BIGINT) AS n_customers, coalesce(total_amount, 0.0) AS total_amount,
       CAST(coalesce(n_fraud, 0) AS BIGINT) AS n_fraud
FROM range(24) g(hour) LEFT JOIN h USING (hour)"""


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles 1..99 of transaction amounts."""
    probs = [round(i / 100, 2) for i in range(1, 100)]
    return profile.approx_quantiles(load_transactions(spark, data_dir, ["Amount"]), "Amount", probs)


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct customers per product category, with exact row counts."""
    return profile.approx_distinct(load_transactions(spark, data_dir, ["ProductCategory", "CustomerId"]), "ProductCategory", "CustomerId")


def eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole exploratory profile as one long table of (section, variable, item, value).

    It stacks the overview, summary statistics, histogram, box-plot numbers,
    category counts and missing values; each part is its own aggregation over
    the export.
    """
    raw = read_table(spark, data_dir, "txn_history")
    # Every part reads the deduplicated export: stage it once.
    tx = materialize(load_transactions(spark, data_dir), "profile_transactions")

    def stack(df: DataFrame, section: str, variable: str, item: str | None, values: list[str]) -> DataFrame:
        item_col = F.col(item).cast("string") if item else F.lit(None).cast("string")
        return df.select(F.lit(section).alias("section"), F.col(variable).cast("string").alias("variable"),
                         item_col.alias("item"),
                         *[F.col(v).cast("double").alias(v) for v in values]).unpivot(
            ["section", "variable", "item"], values, "measure", "value")

    parts = [
        stack(profile.data_overview(spark, raw), "overview", "column_name", "data_type",
              ["position", "n_rows", "n_distinct", "n_columns"]),
        stack(profile.summary_stats(tx), "summary", "variable", None,
              ["n", "mean", "median", "mode", "std", "variance", "value_range", "iqr", "skewness", "kurtosis"]),
        stack(profile.histogram(tx), "histogram", "variable", "bin", ["bin_lo", "bin_hi", "bin_center", "n"]),
        stack(profile.boxplot_stats(tx), "boxplot", "variable", None,
              ["q1", "median", "q3", "iqr", "lower_fence", "upper_fence", "lower_whisker", "upper_whisker",
               "n_outliers"]),
        stack(profile.category_counts(tx), "categories", "variable", "level", ["n", "share", "rank"]),
        stack(profile.missing_values(tx.drop(START_TIME), [n for n, _ in TRANSACTION_COLUMNS]),
              "missing", "column_name", None, ["n_missing", "missing_share", "table_total"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
