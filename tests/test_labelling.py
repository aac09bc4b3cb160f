"""Risk labelling jobs against their SQL statement, plus hand-made fixtures."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from creditlens.operators import ordered
from creditlens.operators import rfms as rfms_ops
from creditlens.plans import labelling
from tests.conftest import assert_matches_sql

CASES = [
    ("customer_risk_labels", labelling.CUSTOMER_RISK_LABELS_SQL),
    ("rfms", labelling.RFMS_SQL),
    ("average_rank", labelling.AVERAGE_RANK_SQL),
    ("risk_label_quartile", labelling.RISK_LABEL_QUARTILE_SQL),
    ("rfms_space", labelling.RFMS_SPACE_SQL),
    ("riskiest_customers", labelling.RISKIEST_CUSTOMERS_SQL),
    ("labelled_transactions", labelling.LABELLED_TRANSACTIONS_SQL),
    ("label_frequency", labelling.LABEL_FREQUENCY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, small_dir, name, sql):
    assert_matches_sql(getattr(labelling, name)(spark, small_dir), sql, small_dir)


@pytest.mark.parametrize("name,sql", CASES[:3], ids=[c[0] for c in CASES[:3]])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, sql):
    assert_matches_sql(getattr(labelling, name)(spark, odd_dir), sql, odd_dir)


def t(text):
    return dt.datetime.fromisoformat(text)


def _fixture(spark):
    rows = [("1", "A", 100.0, t("2024-01-01 08:00")), ("2", "A", 200.0, t("2024-01-05 09:00")),
            ("3", "A", 300.0, t("2024-01-10 12:00")), ("4", "B", -50.0, t("2024-01-02 00:00")),
            ("5", "B", 150.0, t("2024-01-09 18:00")), ("6", "C", 100.0, t("2024-01-03 12:00")),
            ("7", "D", 100.0, t("2024-01-03 12:00")), ("8", "E", 20.0, t("2024-01-01 23:59")),
            ("9", "E", 20.0, t("2024-01-06 13:00")), ("10", None, 5.0, t("2024-01-04 00:00"))]
    return spark.createDataFrame(rows, "TransactionId string, CustomerId string, Amount double, "
                                       "start_time timestamp_ntz")


def test_hand_fixture_labels(spark):
    got = {r.CustomerId: r for r in rfms_ops.customer_labels(_fixture(spark)).collect()}
    assert sorted(got) == ["A", "B", "C", "D", "E"]
    assert [got[c].Recency for c in "ABCDE"] == [0, 0, 7, 7, 3]
    assert [got[c].Frequency for c in "ABCDE"] == [3, 2, 1, 1, 2]
    assert [got[c].Monetary for c in "ABCDE"] == [600.0, 100.0, 100.0, 100.0, 40.0]
    assert got["B"].Stability == pytest.approx(141.4214)
    assert [got[c].RiskScore for c in "ABCDE"] == [5.5, 8.0, 16.0, 16.0, 14.5]
    assert [got[c].RiskLabel for c in "ABCDE"] == [0, 0, 1, 1, 0]


def test_ranks_sum_and_mirror(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([3, 1, 3, 2, 2, 2, 9, 0, 3])],
                               "id long, v double")
    ranks = ordered.value_ranks(df, "v", buckets=3).collect()
    n = 9
    by_value = {r.v: r for r in ranks}
    assert sum(r.rank_asc * r.n for r in ranks) == n * (n + 1) / 2
    assert by_value[2.0].rank_asc == 4.0 and by_value[3.0].rank_asc == 7.0
    for r in ranks:
        assert r.rank_desc == n + 1 - r.rank_asc


@pytest.mark.parametrize("buckets", [1, 2, 7, None])
def test_exact_quantiles_match_pandas(spark, buckets):
    import pandas as pd

    values = [5.0, 1.0, 1.0, 2.5, 9.0, None, 4.0, 4.0, 4.0, 7.5, -3.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    probs = [0.0, 0.25, 0.5, 0.9, 1.0]
    result = ordered.exact_quantiles(df, "x", probs, buckets=buckets)
    got = {r.p: r.quantile for r in result.collect()}
    assert len(got) == len(probs)
    s = pd.Series([v for v in values if v is not None])
    for p, q in got.items():
        assert q == pytest.approx(s.quantile(p))


def test_grouped_quantiles_independent_of_partitioning(spark):
    df = spark.range(0, 1000).select((F.col("id") % 3).alias("g"), ((F.col("id") * 37) % 101).cast("double").alias("x"))
    a = sorted(ordered.exact_quantiles(df, "x", [0.5], ["g"], buckets=2).collect())
    b = sorted(ordered.exact_quantiles(df.repartition(13), "x", [0.5], ["g"], buckets=5).collect())
    c = sorted(ordered.exact_quantiles(df.repartition(5), "x", [0.5], ["g"]).collect())
    assert a == b == c


def test_customers_without_times_keep_a_label(spark):
    rows = [("1", "A", 10.0, None), ("2", "B", 5.0, None)]
    df = spark.createDataFrame(rows, "TransactionId string, CustomerId string, Amount double, "
                                     "start_time timestamp_ntz")
    got = {r.CustomerId: r for r in rfms_ops.customer_labels(df).collect()}
    assert sorted(got) == ["A", "B"]
    assert all(r.RiskScore is None and r.RiskLabel == 0 and r.Recency is None for r in got.values())
