"""Model training jobs: laws that hold whatever values a fit gives."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditlens.operators import metrics, models, sampling
from creditlens.plans import features, modelling, scorecard, scoring
from creditlens.sources import exports
from creditlens.sources.tables import BIN_BREAKS_SCHEMA, TXN_HISTORY_SCHEMA


@pytest.fixture(scope="module")
def toy(spark):
    """Made-up rows whose label follows two of four features, with noise."""
    rng = np.random.default_rng(4)
    x = rng.normal(size=(600, 4)) * [1, 5, 1, 1]
    y = (x[:, 0] + 0.2 * x[:, 1] + 0.5 * rng.normal(size=600) > 0).astype(int)
    rows = [(f"T{i}", *map(float, v), int(label), i % 5) for i, (v, label) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, "TransactionId string, a double, b double, c double, d double, vd int, fold int").persist()


def test_search_reports_every_setting_and_the_preferred_best(toy):
    rows, best, model = models.grid_search(toy, ["a", "b", "c", "d"], "vd", "fold", trees=3)
    assert [r[:3] for r in rows] == [(d, leaf, f) for d in (3, 5, 7) for leaf in (1, 2, 5) for f in ("sqrt", "log2")]
    assert all(rows[i][3] == rows[i + 1][3] for i in range(0, 18, 2))  # both names try two of four features
    top = max(r[3] for r in rows)
    assert best == next(i for i, r in enumerate(rows) if r[3] == top) and best % 2 == 0
    assert model.stages[-1].getNumTrees == 3 and model.stages[-1].getOrDefault("maxDepth") == rows[best][0]


def test_names_for_features_per_split():
    assert [models.features_per_split(n, 12) for n in ("sqrt", "log2")] == [4, 4]
    assert [models.features_per_split(n, 100) for n in ("sqrt", "log2")] == [10, 7]


def test_logistic_fit_reaches_its_optimum(spark, small_dir):
    preds, path = modelling.fitted_once(spark, small_dir)
    lr = models.load_model(path).stages[-1]
    loss = preds.where("split = 'train'").selectExpr("sum(-ln(if(vd = 1, probability, 1 - probability)))").first()[0]
    assert sum(map(abs, lr.coefficients)) + 0.9 * loss <= 0.945


def test_inputs_are_the_same_when_all_that_the_model_reads_is(spark, tmp_path):
    def key(name, batch, amount):
        made_up = ("T1", batch, "A1", "S1", "C1", "UGX", 256, "P1", "I1", "airtime", "web", amount, 5.0, "2018-11-15T02:18:49Z", 2, 0)
        spark.createDataFrame([made_up], TXN_HISTORY_SCHEMA).write.parquet(f"{tmp_path}/{name}/txn_history.parquet")
        spark.createDataFrame([("Amount", "numeric", [1.0], None)], BIN_BREAKS_SCHEMA).write.parquet(f"{tmp_path}/{name}/bin_breaks.parquet")
        return modelling.inputs_key(spark, f"{tmp_path}/{name}")

    first = key("first", "B1", 5.0)
    assert key("other_batch", "B2", 5.0) == first != key("other_amount", "B1", 6.0)


def test_reports_on_the_same_inputs_fit_one_model(spark, small_dir, monkeypatch):
    modelling.fitted_once(spark, small_dir)
    monkeypatch.setattr(modelling, "_fit_logistic", None)
    matrix = {(r.actual, r.predicted): r.n for r in modelling.confusion_matrix(spark, small_dir).collect()}
    right = (matrix[0, 0] + matrix[1, 1]) / sum(matrix.values())
    assert modelling.accuracy_auc(spark, small_dir).first().accuracy == pytest.approx(right)
    weights = {r.feature: (r.weight, r.is_zero) for r in modelling.logistic_coefficients(spark, small_dir).collect()}
    assert set(weights) == {*scorecard.MODEL_FEATURES, "(intercept)"} and all(zero == (weight == 0) for weight, zero in weights.values())


@pytest.fixture(scope="module")
def predictions(spark, small_dir):
    return modelling.logistic_l1(spark, small_dir).persist()


def test_logistic_job_covers_the_split_and_its_metrics_follow_from_it(spark, small_dir, predictions):
    split = {r.TransactionId: (r.split, r.RiskLabel) for r in scorecard.stratified_split(spark, small_dir).collect()}
    rows = predictions.collect()
    assert {r.TransactionId: (r.split, r.vd) for r in rows} == split
    assert all(r.prediction == int(r.probability > 0.5) for r in rows)
    test = [r for r in rows if r.split == "test"]
    accuracy = sum(r.prediction == r.vd for r in test) / len(test)
    found = {(r.split, r.metric): r.value for r in metrics.quality_report(predictions).collect()}
    assert found["test", "accuracy"] == pytest.approx(accuracy)


def test_folds_are_balanced_and_hold_training_rows_only(spark, small_dir, predictions):
    folds = modelling.cv_folds(spark, small_dir)
    sizes = folds.groupBy("vd", "fold").count().collect()
    for label in (0, 1):
        own = [r["count"] for r in sizes if r.vd == label]
        assert len(own) == 5 and max(own) - min(own) <= 1
    assert folds.join(predictions.where("split = 'train'"), "TransactionId").count() == folds.count() == predictions.where("split = 'train'").count()


def test_saved_forest_serves_only_the_rows_it_was_searched_on(spark, small_dir, monkeypatch, tmp_path):
    monkeypatch.setattr(modelling, "models_dir", lambda *_: str(tmp_path))  # no forest is saved there yet
    searched = []

    def search(train, names, label, fold):
        searched.append(train.count())
        model = models.forest_pipeline(names, label, trees=2).fit(train)
        return [(3, 1, "sqrt", 1.0)], 0, model

    monkeypatch.setattr(models, "grid_search", search)
    matrix = modelling.model_matrix_with_split(spark, small_dir).persist()
    monkeypatch.setattr(modelling, "model_matrix_with_split", lambda *_: matrix)
    importances = modelling.feature_importances(spark, small_dir).collect()
    assert sum(r.importance for r in importances) == pytest.approx(1) and [r["rank"] for r in importances] == list(range(1, 13))
    modelling.feature_importances(spark, small_dir)
    assert len(searched) == 1
    changed = matrix.withColumn("Amount", F.col("Amount") + 1)
    monkeypatch.setattr(modelling, "model_matrix_with_split", lambda *_: changed)
    modelling.feature_importances(spark, small_dir)
    assert len(searched) == 2


def test_leakage_free_model_sees_no_test_customer_and_no_label_source(spark, small_dir):
    assert not [f for f in modelling.LEAKAGE_FREE_FEATURES if f.split("_")[0] in ("Recency", "Frequency", "Monetary", "Stability", "RiskScore")]
    matrix = modelling.leakage_free_matrix(spark, small_dir)
    assert set(matrix.columns) == {"TransactionId", "CustomerId", "split", "vd", *modelling.LEAKAGE_FREE_FEATURES}
    assert matrix.groupBy("CustomerId").agg(F.count_distinct("split").alias("n")).where("n > 1").isEmpty()


def test_model_matrix_is_one_scan_without_a_join(spark, small_dir):
    labelled = scorecard.staged_labelled(spark, small_dir)
    plan = scorecard.model_matrix(labelled, *scorecard.fitted_woe(labelled, spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Join" not in plan and "Exchange" not in plan


def test_csv_round_trip_keeps_every_cell(spark, tmp_path):
    cells = ["airtime ", "  tv", "", None, "NA", 'say "hi"', "a,b", "back\\slash", '\\"', "two\nlines", "\r", "\ttab\t", "#", "cr\r\nlf", "ñé漢", "'", '"']
    rows = [(f"T{i}", c, "b", "a", "s", c, None if i % 2 else 254, "p", "q", c, "x", [1.5, float("nan"), None, -1e-7][i % 4], 1e7, " 2020-01-01 ", i, 0)
            for i, c in enumerate(cells)]
    df = spark.createDataFrame(rows, TXN_HISTORY_SCHEMA)
    back = exports.read_csv(spark, exports.write_csv(df, f"{tmp_path}/csv"), TXN_HISTORY_SCHEMA)
    assert sorted(map(str, back.collect())) == sorted(map(str, df.collect()))


def test_csv_files_do_not_grow_with_the_export(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(exports, "ROWS_PER_FILE", 100)
    path = exports.write_csv(spark.range(950).coalesce(1), f"{tmp_path}/csv")
    back = exports.read_csv(spark, path, spark.range(0).schema)
    per_file = [r["count"] for r in back.groupBy(F.input_file_name()).count().collect()]
    assert len(per_file) == 10 and sum(per_file) == 950 and max(per_file) == 100


def test_ingest_quarantines_whole_rows_as_stored(spark, tmp_path):
    good = ("T1", "b", "a", "s", "C1", "KES", 254, "p", "q", "tv ", "x", 1.0, 1.0, "2020-01-01T00:00:00Z", 2, 0)
    bad = ("T2", "b2", "a2", "s2", None, " KES", 254, "p2", "q2", "tv ", "x2", 1.0, 2.0, "not a date", 2, 0)
    spark.createDataFrame([good, bad, bad], TXN_HISTORY_SCHEMA).write.parquet(f"{tmp_path}/txn_history.parquet")
    folder = []
    path = features.fresh_dir
    try:
        features.fresh_dir = lambda session, name: folder.append(path(session, name)) or folder[-1]
        assert [r.TransactionId for r in features.transactions_ingest(spark, str(tmp_path)).collect()] == ["T1"]
    finally:
        features.fresh_dir = path
    assert [tuple(r) for r in spark.read.parquet(f"{folder[0]}/quarantine").collect()] == [(*bad, "CustomerId")]


def test_whole_customers_are_split_with_exact_shares(spark):
    rows = [(f"T{i}", f"C{i % 90}", int(i % 90 < 45)) for i in range(900)]
    df = spark.createDataFrame(rows, "TransactionId string, CustomerId string, RiskLabel int")
    split = sampling.grouped_split(df)
    customers = split.select("CustomerId", "RiskLabel", "split").distinct().groupBy("RiskLabel", "split").count().collect()
    assert {(r.RiskLabel, r.split): r["count"] for r in customers} == {(k, s): n for k in (0, 1) for s, n in (("train", 31), ("test", 14))}
    assert split.count() == 900


def test_frozen_scores_do_not_depend_on_other_customers(spark, small_dir, tmp_path):
    for name in ("txn_history", "bin_breaks", "upload_files"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    lines = spark.read.parquet(f"{small_dir}/upload_rows.parquet")
    first = lines.agg(F.min("file_id")).first()[0]
    own = lines.where(F.col("file_id") == first).persist()
    # A made-up customer with the latest transaction of the file.
    late = own.where("TransactionStartTime like '%Z'").limit(1).withColumns({"line_no": F.lit(9999), "TransactionId": F.lit("T_new"), "CustomerId": F.lit("C_new"),
                                                                            "Amount": F.lit("5"), "TransactionStartTime": F.lit("2031-01-01T00:00:00Z")})
    score = lambda: {r.line_no: r.probability for r in scoring.frozen_batch_score(spark, str(tmp_path)).collect() if r.line_no != 9999}
    own.write.parquet(f"{tmp_path}/upload_rows.parquet")
    before = score()
    late.write.mode("append").parquet(f"{tmp_path}/upload_rows.parquet")
    assert before and score() == before
