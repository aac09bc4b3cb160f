"""Profiling jobs against their SQL statement, and the approximate ones by their bounds."""

from __future__ import annotations

import duckdb
import pytest

from creditlens.plans import profiling
from tests.conftest import assert_matches_sql, duck_for

CASES = [
    ("summary_stats", profiling.SUMMARY_STATS_SQL, 1e-6),
    ("column_range", profiling.COLUMN_RANGE_SQL, 1e-9),
    ("histogram", profiling.HISTOGRAM_SQL, 1e-9),
    ("boxplot_stats", profiling.BOXPLOT_STATS_SQL, 1e-9),
    ("iqr_outliers", profiling.IQR_OUTLIERS_SQL, 1e-9),
    ("category_counts", profiling.CATEGORY_COUNTS_SQL, 1e-9),
    ("missing_values", profiling.MISSING_VALUES_SQL, 1e-9),
    ("preview", profiling.PREVIEW_SQL, 1e-9),
    ("repeated_transactions", profiling.REPEATED_TRANSACTIONS_SQL, 1e-9),
    ("parse_timestamp", profiling.PARSE_TIMESTAMP_SQL, 1e-9),
    ("date_parts", profiling.DATE_PARTS_SQL, 1e-9),
    ("hourly_activity", profiling.HOURLY_ACTIVITY_SQL, 1e-9),
]


@pytest.mark.parametrize("name,sql,rel", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, sql, rel):
    assert_matches_sql(getattr(profiling, name)(spark, odd_dir), sql, odd_dir, rel)


def test_data_overview(spark, odd_dir):
    rows = profiling.data_overview(spark, odd_dir).orderBy("position").collect()
    con = duck_for(odd_dir)
    n_rows, n_distinct = con.sql("SELECT count(*), count(DISTINCT TransactionId) FROM txn_history").fetchall()[0]
    assert [r.column_name for r in rows][:3] == ["TransactionId", "BatchId", "AccountId"]
    assert [r.position for r in rows] == list(range(1, 17))
    assert rows[11].data_type == "double" and rows[6].data_type == "int" and rows[0].data_type == "string"
    assert all(r.n_rows == n_rows and r.n_distinct == n_distinct and r.n_columns == 16 for r in rows)


def test_approx_amount_quantiles_within_rank_bounds(spark, odd_dir):
    got = profiling.approx_amount_quantiles(spark, odd_dir).orderBy("p").collect()
    values = sorted(v for (v,) in duck_for(odd_dir).sql(
        "SELECT Amount FROM (SELECT DISTINCT * FROM txn_history) WHERE Amount IS NOT NULL AND NOT isnan(Amount)").fetchall())
    n = len(values)
    assert len(got) == 99
    prev = None
    for r in got:
        below = sum(1 for v in values if v < r.amount)
        at_or_below = sum(1 for v in values if v <= r.amount)
        assert below <= (r.p + 0.001) * n and at_or_below >= (r.p - 0.001) * n
        assert r.amount in values
        assert prev is None or r.amount >= prev
        prev = r.amount


def test_approx_distinct_customers_close(spark, odd_dir):
    got = {r.ProductCategory: r for r in profiling.approx_distinct_customers(spark, odd_dir).collect()}
    exact = dict((c, (n, d)) for c, n, d in duck_for(odd_dir).sql(
        "SELECT ProductCategory, count(*), count(DISTINCT CustomerId) FROM (SELECT DISTINCT * FROM txn_history) "
        "WHERE ProductCategory IS NOT NULL GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for c, (n, d) in exact.items():
        assert got[c].n_transactions == n
        if d < 100:
            assert got[c].approx_customers == d
        else:
            assert abs(got[c].approx_customers - d) <= 0.05 * d


def test_eda_report_has_every_section(spark, small_dir):
    sections = {r.section for r in profiling.eda_report(spark, small_dir).select("section").distinct().collect()}
    assert sections == {"overview", "summary", "histogram", "boxplot", "categories", "missing"}
