"""Upload checks, per-file labels and scoring."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from creditlens.plans import scoring
from tests.conftest import assert_matches_sql, duck_for

CASES = [
    ("upload_quarantine", scoring.UPLOAD_QUARANTINE_SQL),
    ("upload_file_summary", scoring.UPLOAD_FILE_SUMMARY_SQL),
    ("upload_risk_labels", scoring.UPLOAD_RISK_LABELS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, sql):
    assert_matches_sql(getattr(scoring, name)(spark, odd_dir), sql, odd_dir)


def test_scoring_features_one_row_per_valid_line(spark, small_dir):
    feats = scoring.scoring_features(spark, small_dir)
    n_valid = duck_for(small_dir).sql(
        "WITH " + scoring._LINES_SQL + " SELECT count(*) FROM checked WHERE reason IS NULL").fetchall()[0][0]
    assert feats.count() == n_valid
    assert feats.select("file_id", "line_no").distinct().count() == n_valid
    assert feats.where(F.col("Recency_woe").isNull()).count() == 0


def test_reply_lengths_add_up(spark, small_dir):
    reply = scoring.upload_predictions_reply(spark, small_dir).collect()
    lines = dict(duck_for(small_dir).sql(
        "SELECT file_id, count(DISTINCT line_no) FROM upload_rows GROUP BY 1").fetchall())
    files = [r[0] for r in duck_for(small_dir).sql("SELECT file_id FROM upload_files").fetchall()]
    assert sorted(r.file_id for r in reply) == sorted(files)
    for r in reply:
        assert len(r.predictions) + r.n_rejected == lines.get(r.file_id, 0)
        assert set(r.predictions) <= {0, 1}


def test_frozen_ranks_against_history(spark):
    from creditlens.operators import rfms as rfms_ops

    ref_rows = [(f"R{i}", i % 5, 1 + i % 3, float(i % 4) * 10, float(i % 2)) for i in range(40)]
    ref = spark.createDataFrame(ref_rows, "CustomerId string, Recency long, Frequency long, Monetary double, "
                                          "Stability double")
    population = rfms_ops.rank_distribution(ref)
    new_rows = [("N1", 2, 3, 15.0, 0.0), ("N2", 9, 1, 30.0, 1.0), ("N3", 0, 2, -5.0, 0.5)]
    new = spark.createDataFrame(new_rows, ref.schema)
    got = {r.CustomerId: r.RiskScore for r in rfms_ops.frozen_risk_scores(new, population).collect()}
    alone = {r.CustomerId: r.RiskScore
             for r in rfms_ops.frozen_risk_scores(new.where("CustomerId = 'N2'"), population).collect()}
    assert alone["N2"] == got["N2"]

    def rank(values, v, ascending):
        below = sum(1 for x in values if (x < v if ascending else x > v))
        ties = sum(1 for x in values if x == v)
        return below + (ties + 1) / 2

    cols = {"Recency": (1, True), "Frequency": (2, False), "Monetary": (3, False), "Stability": (4, False)}
    for row in new_rows:
        want = sum(rank([r[i] for r in ref_rows], row[i], asc) for i, asc in cols.values())
        assert got[row[0]] == want


def test_frozen_batch_score_one_row_per_valid_line(spark, small_dir):
    preds = scoring.frozen_batch_score(spark, small_dir)
    n_valid = duck_for(small_dir).sql(
        "WITH " + scoring._LINES_SQL + " SELECT count(*) FROM checked WHERE reason IS NULL").fetchall()[0][0]
    rows = preds.collect()
    assert len(rows) == n_valid
    assert all(0.0 <= r.probability <= 1.0 and r.prediction in (0, 1) for r in rows)
