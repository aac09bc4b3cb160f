"""Jobs whose parts are tested elsewhere: against SQL where it states the result, else by what must hold."""

from __future__ import annotations

from functools import partial

import pytest

from creditlens.operators import models
from creditlens.plans import features, labelling, modelling, scorecard
from tests.conftest import assert_matches_sql

METRICS = {(split, metric) for split in ("train", "test") for metric in ("ks", "roc_auc", "accuracy", "balanced_accuracy", "precision", "recall", "f1")}


@pytest.mark.parametrize("job, sql", [
    (scorecard.split_by_customer, scorecard.SPLIT_BY_CUSTOMER_SQL), (features.csv_export_ingest, features.CSV_EXPORT_INGEST_SQL),
    (features.customer_history_features, features.CUSTOMER_HISTORY_FEATURES_SQL)], ids=lambda x: getattr(x, "__name__", ""))
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir)


def test_approximate_labels_differ_only_around_the_median(spark, mid_dir):
    exact = {r.CustomerId: r for r in labelling.customer_risk_labels(spark, mid_dir).collect()}
    found = labelling.approx_risk_labels(spark, mid_dir).collect()
    assert {r.CustomerId: r.RiskScore for r in found} == {c: r.RiskScore for c, r in exact.items()}
    assert sum(r.RiskLabel != exact[r.CustomerId].RiskLabel for r in found) <= 0.001 * len(found) + 1


def test_matrices_follow_the_split(spark, small_dir):
    split = {r.TransactionId: (r.split, r.RiskLabel) for r in scorecard.stratified_split(spark, small_dir).collect()}
    exported = scorecard.train_test_export(spark, small_dir)
    matrix = scorecard.select_features(spark, small_dir)
    assert exported.drop("split").select(matrix.columns).exceptAll(matrix).isEmpty()
    for frame in (exported, scorecard.training_set(spark, small_dir)):
        assert {*frame.columns} == {"TransactionId", *scorecard.MODEL_FEATURES, "vd", "split"}
        assert {r.TransactionId: (r.split, r.vd) for r in frame.select("TransactionId", "split", "vd").collect()} == split


def test_training_reports(spark, small_dir):
    report = {(r.split, r.metric): r.value for r in modelling.train_logistic_model(spark, small_dir).collect()}
    assert set(report) == METRICS
    assert {r.split: r.auc for r in modelling.roc_auc(spark, small_dir).collect()} == pytest.approx({s: report[s, "roc_auc"] for s in ("train", "test")})
    assert {r.split: r.ks for r in modelling.ks_statistic(spark, small_dir).collect()} == pytest.approx({s: report[s, "ks"] for s in ("train", "test")})
    fair = {(r.split, r.metric): r.value for r in modelling.train_leakage_free_model(spark, small_dir).collect()}
    assert set(fair) == METRICS and fair["test", "roc_auc"] < report["test", "roc_auc"]


def test_forests(spark, small_dir, monkeypatch):
    rows = modelling.random_forest(spark, small_dir).collect()
    assert all(r.prediction == int(r.probability > 0.5) for r in rows) and sum(r.prediction == r.vd for r in rows) > 0.95 * len(rows)
    monkeypatch.setattr(models, "GRID_DEPTHS", [3])
    monkeypatch.setattr(models, "GRID_MIN_LEAF", [5])
    monkeypatch.setattr(models, "grid_search", partial(models.grid_search, trees=3))
    grid = modelling.grid_search_cv(spark, small_dir).collect()
    assert [(r.max_depth, r.min_leaf, r.max_features) for r in grid] == [(3, 5, "sqrt"), (3, 5, "log2")] and [r.is_best for r in grid] == [True, False]
    assert {(r.split, r.metric) for r in modelling.train_random_forest(spark, small_dir).collect()} == METRICS


def test_a_loaded_model_predicts_the_same(spark, small_dir):
    rows = modelling.model_save_load(spark, small_dir).collect()
    assert rows and all(r.same for r in rows)
