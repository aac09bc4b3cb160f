"""Properties of the ordering, split and IV operators on generated data."""

from __future__ import annotations

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from creditlens.operators import ordered, sampling, woe

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(values=st.lists(st.integers(min_value=-5, max_value=5), min_size=1, max_size=40),
       buckets=st.integers(min_value=1, max_value=6))
def test_average_ranks_match_pandas(spark, values, buckets):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "id long, v double")
    got = {r.v: (r.rank_asc, r.rank_desc) for r in ordered.value_ranks(df, "v", buckets=buckets).collect()}
    s = pd.Series(values, dtype=float)
    asc, desc = s.rank(method="average"), s.rank(method="average", ascending=False)
    for v, a, d in zip(s, asc, desc):
        assert got[v] == (a, d)
    n = len(values)
    assert sum(got[v][0] for v in s) == n * (n + 1) / 2


@SETTINGS
@given(values=st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=30),
       p=st.sampled_from([0.0, 0.1, 0.25, 0.5, 0.9, 1.0]))
def test_exact_quantile_matches_pandas(spark, values, p):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    want = pd.Series(values).quantile(p)
    for buckets in (None, 3):
        found = ordered.exact_quantiles(df, "x", [p], buckets=buckets).collect()[0].quantile
        assert found == pytest.approx(want, rel=1e-12, abs=1e-9)


def test_split_ignores_partitioning(spark):
    rows = [(f"T{i}", i % 3 == 0) for i in range(300)]
    df = spark.createDataFrame(rows, "TransactionId string, flag boolean").withColumn(
        "RiskLabel", F.col("flag").cast("int"))
    a = {r.TransactionId: r.split for r in sampling.stratified_split(df).collect()}
    b = {r.TransactionId: r.split for r in sampling.stratified_split(df.repartition(7)).collect()}
    assert a == b
    for label in (0, 1):
        members = [t for t, flag in rows if int(flag) == label]
        assert sum(a[t] == "train" for t in members) == round(len(members) * 0.7)


def test_folds_are_balanced(spark):
    df = spark.createDataFrame([(f"T{i}", int(i % 4 == 0)) for i in range(203)], "TransactionId string, vd int")
    rows = sampling.fold_assignment(df).collect()
    for label in (0, 1):
        sizes = [sum(1 for r in rows if r.vd == label and r.fold == f) for f in range(5)]
        assert max(sizes) - min(sizes) <= 1


def test_information_value_label_flip(spark):
    rows = [(f"T{i}", f"L{i % 5}", float(i % 7), int((i * 13) % 10 < 3 + i % 5)) for i in range(500)]
    df = spark.createDataFrame(rows, "TransactionId string, cat string, num double, RiskLabel int")
    iv = {r.variable: r.info_value for r in woe.information_value(df, ["cat", "num"]).collect()}
    flipped = df.withColumn("RiskLabel", 1 - F.col("RiskLabel"))
    iv2 = {r.variable: r.info_value for r in woe.information_value(flipped, ["cat", "num"]).collect()}
    for k in iv:
        assert iv[k] >= 0
        assert iv[k] == pytest.approx(iv2[k])


def test_grouped_split_keeps_customers_whole(spark):
    rows = [(f"T{i}", f"C{i % 37}", int((i % 37) % 3 == 0)) for i in range(400)]
    df = spark.createDataFrame(rows, "TransactionId string, CustomerId string, RiskLabel int")
    out = sampling.grouped_split(df).collect()
    assert len(out) == 400
    per_customer = {}
    for r in out:
        per_customer.setdefault(r.CustomerId, set()).add(r.split)
    assert all(len(s) == 1 for s in per_customer.values())
    for label in (0, 1):
        customers = {c for c in per_customer if int(c[1:]) % 3 == 0} if label else \
            {c for c in per_customer if int(c[1:]) % 3 != 0}
        assert sum("train" in per_customer[c] for c in customers) == round(len(customers) * 0.7)
