"""Edge cases on small made-up rows: constant columns, empty amounts, class sizes, bin edges."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from creditlens.operators import features, profile, sampling, woe
from creditlens.operators import rfms as rfms_ops
from creditlens.sources.breaks import VariableBins


def test_constant_column(spark):
    df = spark.createDataFrame([(f"T{i}", 7.0, 7.0) for i in range(6)], "TransactionId string, Amount double, Value double")
    stats = {r.variable: r for r in profile.summary_stats(df).collect()}
    assert stats["Amount"].skewness == 0.0 and stats["Amount"].kurtosis == 0.0 and stats["Amount"].iqr == 0.0
    hist = sorted((r.bin, r.bin_lo, r.bin_hi, r.n) for r in profile.histogram(df).collect() if r.variable == "Amount")
    assert hist[0][1] == pytest.approx(6.5) and hist[-1][2] == pytest.approx(7.5)
    assert sum(h[3] for h in hist) == 6
    scaled = features.minmax_scale(df, ["Amount"]).collect()
    assert all(r.Amount_scaled == 0.0 for r in scaled)


def test_customer_with_only_null_amounts(spark):
    rows = [("1", "A", None, "2024-01-01 00:00:00"), ("2", "A", None, "2024-01-02 00:00:00"),
            ("3", "B", 5.0, "2024-01-03 00:00:00")]
    df = spark.createDataFrame(rows, "TransactionId string, CustomerId string, Amount double, t string").withColumn(
        "start_time", F.col("t").cast("timestamp_ntz"))
    agg = {r.CustomerId: r for r in features.customer_aggregates(df).collect()}
    assert agg["A"].total_transaction_amount == 0.0 and agg["A"].std_transaction_amount == 0.0
    assert agg["A"].average_transaction_amount is None and agg["A"].transaction_count == 2
    m = {r.CustomerId: r for r in rfms_ops.rfms(df).collect()}
    assert m["A"].Monetary == 0.0 and m["A"].Stability == 0.0 and m["A"].Recency == 1


def test_class_of_45_rows_puts_31_in_train(spark):
    df = spark.createDataFrame([(f"T{i}", 1) for i in range(45)], "TransactionId string, RiskLabel int")
    rows = sampling.stratified_split(df).collect()
    assert sum(r.split == "train" for r in rows) == 31


def test_value_on_a_break_and_unseen_levels(spark):
    bins = [VariableBins("Amount", "numeric", cut_points=[0.0, 100.0]),
            VariableBins("ChannelId", "categorical", groups=[["C1"], ["C2", "C3"]])]
    rows = [("a", 0.0, "C1", 1), ("b", 100.0, "C2", 0), ("c", -1.0, "C3", 1), ("d", None, None, 0),
            ("e", 50.0, "C1", 0), ("f", 150.0, "C2", 1)]
    df = spark.createDataFrame(rows, "TransactionId string, Amount double, ChannelId string, RiskLabel int")
    labels = {r.TransactionId: (r.Amount, r.ChannelId) for r in df.select(
        "TransactionId", *[woe.bin_label(vb, F.col(vb.variable)).alias(vb.variable) for vb in bins]).collect()}
    assert labels["a"] == ("2", "1") and labels["b"] == ("3", "2") and labels["c"] == ("1", "2")
    assert labels["d"] == ("missing", "missing")
    table = woe.woe_table(df, bins)
    lookup = woe.woe_lookup(table)
    new = spark.createDataFrame([("z", 5.0, "C9", 0)], df.schema)
    applied = woe.woe_apply(new, bins, lookup).collect()[0]
    assert applied.ChannelId_woe == 0.0
    assert applied.Amount_woe == pytest.approx(lookup["Amount"]["2"])
