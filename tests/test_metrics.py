"""Evaluation operators on hand-made predictions."""

from __future__ import annotations

import pytest

from creditlens.operators import metrics

SCORES = [0.9, 0.8, 0.8, 0.6, 0.4, 0.4, 0.2, 0.1]
LABELS = [1, 1, 0, 1, 1, 0, 0, 0]


@pytest.fixture
def preds(spark):
    rows = [(f"t{i}", "test", y, s, int(s > 0.5)) for i, (s, y) in enumerate(zip(SCORES, LABELS))]
    rows += [(f"u{i}", "train", y, s, int(s > 0.5)) for i, (s, y) in enumerate(zip(SCORES, LABELS))]
    return spark.createDataFrame(rows, "TransactionId string, split string, vd int, probability double, "
                                       "prediction int")


def test_ks_auc_gini(preds):
    ks = {r.split: r for r in metrics.ks_statistic(preds).collect()}
    auc = {r.split: r for r in metrics.roc_auc(preds).collect()}
    for split in ("test", "train"):
        assert ks[split].ks == pytest.approx(0.5)
        assert ks[split].ks_threshold == pytest.approx(0.2)
        assert auc[split].auc == pytest.approx(0.8125)
        assert auc[split].gini == pytest.approx(0.625)


def test_roc_curve_points(preds):
    pts = sorted((r.threshold, r.fpr, r.tpr) for r in metrics.roc_curve(preds).collect() if r.split == "test")
    assert len(pts) == len(set(SCORES))
    assert pts[0][1:] == (1.0, 1.0)
    for (_, f1, t1), (_, f2, t2) in zip(pts, pts[1:]):
        assert f2 <= f1 and t2 <= t1
    # Trapezoids under the curve from (0, 0) give the AUC.
    curve = [(0.0, 0.0)] + sorted((f, t) for _, f, t in pts)
    area = sum((f2 - f1) * (t1 + t2) / 2 for (f1, t1), (f2, t2) in zip(curve, curve[1:]))
    assert area == pytest.approx(0.8125)


def test_published_confusion_counts(spark):
    rows = [(1, 1)] * 2262 + [(0, 0)] * 26351 + [(0, 1)] * 48 + [(1, 0)] * 37
    df = spark.createDataFrame(rows, "vd int, prediction int")
    r = metrics.accuracy_auc(df).collect()[0]
    assert r.accuracy == pytest.approx(0.9970381211234233, abs=1e-15)
    assert r.hard_auc == pytest.approx(0.9910438977078445, abs=1e-15)
    cells = {(c.actual, c.predicted): c.n for c in metrics.confusion_matrix(df).collect()}
    assert cells == {(1, 1): 2262, (0, 0): 26351, (0, 1): 48, (1, 0): 37}


def test_report_with_a_class_never_predicted(spark):
    df = spark.createDataFrame([(0, 0), (0, 0), (1, 0)], "vd int, prediction int")
    rep = {r.label: r for r in metrics.classification_report(df).collect()}
    assert rep["1"].precision == 0.0 and rep["1"].recall == 0.0 and rep["1"].f1 == 0.0
    assert rep["0"].precision == pytest.approx(2 / 3) and rep["0"].recall == 1.0
    assert rep["macro avg"].support == 3 and rep["weighted avg"].support == 3
    cells = {(c.actual, c.predicted): c.n for c in metrics.confusion_matrix(df).collect()}
    assert cells[(0, 1)] == 0 and cells[(1, 1)] == 0


def test_quality_report_rows(preds):
    rows = metrics.quality_report(preds).collect()
    names = {(r.split, r.metric) for r in rows}
    assert names == {(s, m) for s in ("train", "test") for m in metrics.METRIC_NAMES}


def test_auc_agrees_with_mllib_evaluator(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    rows = [(f"t{i}", "test", int((i * 7) % 10 < 4), ((i * 37) % 23) / 23.0, 0) for i in range(300)]
    df = spark.createDataFrame(rows, "TransactionId string, split string, vd int, probability double, "
                                     "prediction int")
    ours = metrics.roc_auc(df).collect()[0].auc
    theirs = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="vd",
                                           metricName="areaUnderROC", numBins=0).evaluate(
        df.withColumn("vd", df.vd.cast("double")))
    assert ours == pytest.approx(theirs, rel=1e-9)
