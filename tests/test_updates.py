"""Jobs that merge uploads into the history, against plain versions."""

from __future__ import annotations

import math

import pytest

from creditlens.functions import utc_time
from creditlens.operators import drift, rfms
from creditlens.plans import features, updates
from tests.conftest import assert_frames_match, assert_matches_sql, duck_for


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_refreshed_labels_match_sql(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(updates.refresh_risk_labels(spark, data_dir), updates.REFRESH_RISK_LABELS_SQL, data_dir)


def test_merged_states_equal_one_state(spark):
    rows = [(c, a, f"2029-01-{d:02d}T00:00:00Z") for c, a, d in
            [("A", 1.5, 1), ("A", 1e6, 2), ("A", None, 3), ("B", 7.0, 4), (None, 3.0, 9), ("C", None, 5), ("A", -2.25, 6), ("B", 7.0, 2), ("D", 1.0, 1), (None, 1.0, 1)]]
    tx = spark.createDataFrame(rows, "CustomerId string, Amount double, t string").withColumn("start_time", utc_time("t")).drop("t")
    parts = [spark.createDataFrame(tx.collect()[a:b], tx.schema) for a, b in ((0, 5), (5, 10))]
    merged = rfms.state_measures(rfms.merge_states(*map(rfms.customer_state, parts)))
    assert_frames_match(merged.toPandas(), rfms.rfms(tx).toPandas())


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_merged_table_keeps_the_history_and_adds_each_new_transaction_once(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    merged = updates.merge_uploads(spark, data_dir)
    clean = features.transactions_ingest(spark, data_dir)
    assert merged.columns == [*clean.columns, "file_id"] and merged.drop("file_id").schema == clean.schema
    assert merged.where("file_id is null").drop("file_id").exceptAll(clean).isEmpty() and merged.where("file_id is null").count() == clean.count()
    expected = duck_for(data_dir).sql("WITH " + updates._ADDED_SQL + " SELECT TransactionId, file_id, CAST(trim(Amount) AS DOUBLE) FROM added").fetchall()
    found = [(r.TransactionId, r.file_id, r.Amount) for r in merged.where("file_id is not null").collect()]
    assert sorted(found) == sorted(expected) and found


def test_drift_of_made_up_counts(spark):
    counts = spark.createDataFrame([(1, "x", "1", 30), (1, "x", "2", 10), (2, "x", "3", 5)], "file_id long, variable string, bin string, n long")
    known = spark.createDataFrame([("x", "1", 50), ("x", "2", 50)], "variable string, bin string, n long")
    found = {r.file_id: (r.n_lines, r.psi) for r in drift.stability_index(counts, known, "file_id").collect()}
    index = lambda u, h: sum((a / sum(u) - b / sum(h)) * math.log((a / sum(u)) / (b / sum(h))) for a, b in zip(u, h))
    assert found == {1: (40, pytest.approx(index([30, 10], [50, 50]))), 2: (5, pytest.approx(index([5, 0.9, 0.9], [0.9, 50, 50])))}


def test_drift_has_a_row_per_file_and_variable(spark, small_dir):
    rows = updates.upload_drift(spark, small_dir).collect()
    variables = {"Amount", "Value", "FraudResult", "ChannelId", "PricingStrategy", "ProductCategory", "ProductId", "ProviderId"}
    files = dict(duck_for(small_dir).sql("WITH " + updates._LINES_SQL + " SELECT file_id, count(*) FROM checked WHERE reason IS NULL GROUP BY 1").fetchall())
    assert {(r.file_id, r.variable): r.n_lines for r in rows} == {(f, v): n for f, n in files.items() for v in variables}
    assert all(r.psi >= 0 for r in rows)
