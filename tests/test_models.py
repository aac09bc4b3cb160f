"""Model operators on small made-up matrices: fit, coefficients, save and load."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from creditlens.operators import models
from creditlens.session import list_names, work_root

FEATURES = ["x1", "x2"]


@pytest.fixture
def matrix(spark):
    rows = []
    for i in range(400):
        x1 = (i % 20) / 2.0
        x2 = ((i * 7) % 13) / 3.0
        y = 1 if x1 + 0.3 * x2 + ((i * 31) % 5 - 2) > 5 else 0
        rows.append((f"t{i}", x1, x2, y))
    return spark.createDataFrame(rows, "TransactionId string, x1 double, x2 double, vd int")


def test_coefficients_reproduce_probabilities(matrix):
    model = models.logistic_pipeline(FEATURES, "vd").fit(matrix)
    coefs = dict(models.coefficients(model, FEATURES))
    preds = models.predict(model, matrix, ["x1", "x2"]).collect()
    for r in preds[:50]:
        z = coefs["(intercept)"] + coefs["x1"] * r.x1 + coefs["x2"] * r.x2
        assert r.probability == pytest.approx(1 / (1 + math.exp(-z)), rel=1e-9, abs=1e-12)
        assert r.prediction == int(r.probability > 0.5)


def test_logistic_fit_writes_no_rows_and_lets_go_of_those_in_memory(spark, matrix):
    kept = lambda: set(spark.sparkContext._jsc.getPersistentRDDs().keys())
    written, held = set(list_names(spark, work_root(spark))), kept()
    models.logistic_pipeline(FEATURES, "vd").fit(matrix)
    assert set(list_names(spark, work_root(spark))) == written and kept() <= held


def test_forest_importances_sum_to_one(matrix):
    model = models.forest_pipeline(FEATURES, "vd", trees=10, depth=3, min_leaf=2).fit(matrix)
    imp = models.importances(model, FEATURES)
    assert sum(v for _, v in imp) == pytest.approx(1.0)
    assert all(v >= 0 for _, v in imp)


def test_save_and_load_keep_predictions(spark, matrix, tmp_path):
    model = models.logistic_pipeline(FEATURES, "vd").fit(matrix)
    path = models.save_model(model, str(tmp_path), "logistic_regression_model")
    name = os.path.basename(path)
    assert models.saved_at(name, "logistic_regression_model") is not None
    assert name.endswith("-00") and name.count("-") == 7
    before = {r.TransactionId: r.probability for r in models.predict(model, matrix, ["TransactionId"]).collect()}
    loaded = models.load_model(path)
    after = {r.TransactionId: r.probability for r in models.predict(loaded, matrix, ["TransactionId"]).collect()}
    assert before == after


def test_newest_model_by_save_time():
    names = ["logistic_regression_model-02-01-2029-10-00-00-00", "logistic_regression_model-31-12-2028-23-59-59-00",
             "random_forest_model-05-05-2030-00-00-00-00", "notes"]
    assert models.newest_model(names, "logistic_regression_model") == names[0]


def test_one_label_value_is_a_clear_error(spark):
    df = spark.createDataFrame([(1.0, 0), (2.0, 0)], "x1 double, vd int")
    with pytest.raises(ValueError, match="distinct value"):
        models.require_two_classes(df, "vd")


def test_fit_reaches_the_optimum_where_scales_differ_and_classes_hardly_overlap(spark):
    rng = np.random.default_rng(5)
    latent = rng.standard_normal(3000)
    x = np.column_stack([1e6 * latent, 1e6 * latent + 1e3 * rng.standard_normal(3000), np.exp(4 * rng.standard_normal(3000)), np.full(3000, 7.0), np.round(latent, 1)])
    y = (latent + 0.01 * rng.standard_normal(3000) > 0.3).astype(float)
    names = ["a", "b", "c", "d", "e"]
    rows = spark.createDataFrame([(*map(float, row), int(label)) for row, label in zip(x, y)], ", ".join(f"{n} double" for n in names) + ", vd int")
    fitted = models.logistic_pipeline(names, "vd").fit(rows.repartition(3)).stages[-1]
    weights = np.array(fitted.coefficients)
    high = 1 / (1 + np.exp(-(x @ weights + fitted.intercept)))
    # At the optimum each slope balances the penalty, or stays below it where the weight is 0.
    slopes, size = 0.9 * x.T @ (high - y), np.abs(x).max(axis=0)
    assert abs((high - y).sum()) < 1e-2
    for slope, weight, top in zip(slopes, weights, size):
        assert abs(slope + np.sign(weight)) < 1e-2 * max(1, top / 1e3) if weight else abs(slope) < 1 + 1e-2 * max(1, top)
