"""Model training and evaluation jobs.

The model matrix is the twelve features of the scorecard plus the label
``vd``, split 70/30 by class. Models are fitted on the training rows only;
probabilities are reported for both splits.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.operators import metrics, models, sampling, woe
from creditlens.plans import scorecard
from creditlens.plans.common import LABELLED_INPUT
from creditlens.plans.scorecard import MODEL_FEATURES, SPLIT_SEED, TARGET
from creditlens.session import fresh_dir, list_names, materialize, work_root
from creditlens.sources.breaks import load_saved_bins, save_bins
from creditlens.sources.tables import read_table

FOLD_SEED = 42
LOGISTIC_PREFIX = "logistic_regression_model"
FOREST_PREFIX = "random_forest_model"


def model_matrix_with_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the model matrix with their train/test split, written once."""
    labelled = scorecard.labelled_with_split(spark, data_dir)
    matrix = scorecard.model_matrix(labelled, *scorecard.fitted_woe(labelled, spark, data_dir), keep=("split",))
    return materialize(models.model_input(matrix, MODEL_FEATURES), "model_matrix")


def models_dir(spark: SparkSession, data_dir: str | None = None) -> str:
    """Where models are saved: one folder per training data folder."""
    root = os.path.join(work_root(spark), "models")
    if data_dir is None:
        return root
    name = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    tag = hashlib.sha1(name.rstrip("/").encode()).hexdigest()[:16]
    return os.path.join(root, tag)


def _fit_logistic(matrix: DataFrame, features: list[str] = MODEL_FEATURES):
    train = matrix.where(F.col("split") == "train")
    models.require_two_classes(train, TARGET)
    return models.logistic_pipeline(features, TARGET).fit(train.select(*features, TARGET))


def inputs_key(spark: SparkSession, data_dir: str) -> str:
    """A fingerprint of all rows that the model matrix is made from, in any order."""
    sums = []
    for rows in (read_table(spark, data_dir, "txn_history").select("TransactionId", *LABELLED_INPUT), read_table(spark, data_dir, "bin_breaks")):
        sums += rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).first()
    return hashlib.sha1(":".join(map(str, sums)).encode()).hexdigest()[:16]


def predictions_dir(spark: SparkSession, data_dir: str, key: str) -> str:
    """Where the predictions of models fitted on exactly these inputs are kept."""
    return os.path.join(models_dir(spark, data_dir), "predictions", key)


def fit_and_predict(spark: SparkSession, data_dir: str, folder: str) -> str:
    """Fit the logistic model, save it for the scoring jobs and keep its
    probability for every row in ``folder``; returns the name they share."""
    matrix = model_matrix_with_split(spark, data_dir)
    model = _fit_logistic(matrix)
    name = os.path.basename(models.save_model(model, models_dir(spark, data_dir), LOGISTIC_PREFIX))
    preds = models.predict(model, matrix, ["TransactionId", "split", F.col(TARGET).cast("int").alias(TARGET)])
    preds.write.parquet(os.path.join(folder, name))
    return name


def fitted_once(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    """Predictions and path of the newest logistic model fitted on exactly the
    present inputs; one is fitted first when there is none."""
    folder = predictions_dir(spark, data_dir, inputs_key(spark, data_dir))
    written = [name for name in list_names(spark, folder) if "_SUCCESS" in list_names(spark, os.path.join(folder, name))]
    name = models.newest_model(written, LOGISTIC_PREFIX) or fit_and_predict(spark, data_dir, folder)
    return spark.read.parquet(os.path.join(folder, name)), os.path.join(models_dir(spark, data_dir), name)


def _fresh_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = predictions_dir(spark, data_dir, inputs_key(spark, data_dir))
    return spark.read.parquet(os.path.join(folder, fit_and_predict(spark, data_dir, folder)))


def logistic_l1(spark: SparkSession, data_dir: str) -> DataFrame:
    """L1 logistic regression fitted on train; class-1 probability for every row."""
    return _fresh_predictions(spark, data_dir).select("TransactionId", "split", TARGET, "probability", "prediction")


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight of each feature in the fitted logistic regression, and its intercept."""
    rows = models.coefficients(models.load_model(fitted_once(spark, data_dir)[1]), MODEL_FEATURES)
    return spark.createDataFrame([(f, w, w == 0.0) for f, w in rows],
                                 "feature string, weight double, is_zero boolean")


def _test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return fitted_once(spark, data_dir)[0].where(F.col("split") == "test")


def ks_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kolmogorov-Smirnov separation of the logistic probabilities, per split."""
    return metrics.ks_statistic(fitted_once(spark, data_dir)[0])


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of the logistic probabilities, one per distinct probability and split."""
    return metrics.roc_curve(fitted_once(spark, data_dir)[0])


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC and Gini of the logistic probabilities, per split."""
    return metrics.roc_auc(fitted_once(spark, data_dir)[0])


def accuracy_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and hard-prediction AUC on the test rows."""
    return metrics.accuracy_auc(_test_rows(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support on the test rows."""
    return metrics.classification_report(_test_rows(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual against predicted class on the test rows."""
    return metrics.confusion_matrix(_test_rows(spark, data_dir))


def train_logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logistic regression on train, save it under a timestamped name,
    keep per-row probabilities and report train and test quality."""
    return metrics.quality_report(_fresh_predictions(spark, data_dir))


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 200-tree forest (depth 5, leaf size 5, sqrt features, seed 42) fitted on train."""
    matrix = model_matrix_with_split(spark, data_dir)
    train = matrix.where(F.col("split") == "train")
    models.require_two_classes(train, TARGET)
    model = models.forest_pipeline(MODEL_FEATURES, TARGET).fit(train)
    return models.predict(model, matrix, ["TransactionId", "split", F.col(TARGET).cast("int").alias(TARGET)])


def _with_folds(matrix: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Training rows of a model matrix in five stratified folds, with the columns in ``keep``."""
    return sampling.fold_assignment(matrix.where(F.col("split") == "train"), label=TARGET, seed=FOLD_SEED, keep=keep)


def cv_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows in five stratified cross-validation folds."""
    return _with_folds(model_matrix_with_split(spark, data_dir)).select(
        "TransactionId", F.col(TARGET).cast("int").alias(TARGET), "fold")


def forest_dir(spark: SparkSession, data_dir: str, matrix: DataFrame) -> str:
    """Where forests searched on exactly these training rows are saved."""
    row = F.xxhash64("TransactionId", *MODEL_FEATURES, TARGET).cast("decimal(38,0)")
    total, count = matrix.where(F.col("split") == "train").agg(F.sum(row), F.count(F.lit(1))).first()
    return os.path.join(models_dir(spark, data_dir), f"rows-{hashlib.sha1(f'{total}:{count}'.encode()).hexdigest()[:16]}")


def search_forest(spark: SparkSession, data_dir: str, matrix: DataFrame):
    """Search the grid on the training rows and save the refitted best forest;
    returns the accuracies, the index of the best setting and its forest."""
    rows, best, model = models.grid_search(_with_folds(matrix, MODEL_FEATURES), MODEL_FEATURES, TARGET, "fold")
    models.save_model(model, forest_dir(spark, data_dir, matrix), FOREST_PREFIX)
    return rows, best, model


def grid_search_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean five-fold accuracy of every forest setting, the best one marked.

    The best setting, refitted on all training rows, is saved as a
    timestamped forest model for these rows.
    """
    rows, best, _ = search_forest(spark, data_dir, model_matrix_with_split(spark, data_dir))
    return spark.createDataFrame(
        [(d, leaf, mf, acc, i == best) for i, (d, leaf, mf, acc) in enumerate(rows)],
        "max_depth int, min_leaf int, max_features string, mean_accuracy double, is_best boolean")


def best_forest(spark: SparkSession, data_dir: str):
    """The newest forest saved for exactly the present training rows; the
    search runs (and saves its best forest) first when there is none."""
    matrix = model_matrix_with_split(spark, data_dir)
    folder = forest_dir(spark, data_dir, matrix)
    name = models.newest_model(list_names(spark, folder), FOREST_PREFIX)
    return models.load_model(os.path.join(folder, name)) if name else search_forest(spark, data_dir, matrix)[2]


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importance of each feature in the best forest of the search."""
    model = best_forest(spark, data_dir)
    imp = sorted(models.importances(model, MODEL_FEATURES), key=lambda t: (-t[1], t[0]))
    return spark.createDataFrame([(f, v, i + 1) for i, (f, v) in enumerate(imp)],
                                 "feature string, importance double, rank int")


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the forest grid by cross-validated accuracy, refit the best on
    train, save it under a timestamped name and report its quality."""
    matrix = model_matrix_with_split(spark, data_dir)
    _, _, model = search_forest(spark, data_dir, matrix)
    preds = materialize(models.predict(model, matrix, ["TransactionId", "split",
                                                       F.col(TARGET).cast("int").alias(TARGET)]),
                        "forest_predictions")
    return metrics.quality_report(preds)


def model_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the logistic model with its fitted bins, load both in a fresh
    session, re-encode and re-score the rows there, and compare predictions."""
    labelled = scorecard.labelled_with_split(spark, data_dir)
    bins, lookup = scorecard.fitted_woe(labelled, spark, data_dir)
    matrix = materialize(models.model_input(scorecard.model_matrix(labelled, bins, lookup, keep=("split",)), MODEL_FEATURES), "model_matrix")
    staged = fresh_dir(spark, "rows_to_score")
    labelled.write.parquet(staged)
    model = _fit_logistic(matrix)
    saved = models.predict(model, matrix, ["TransactionId"])
    path = models.save_model(model, models_dir(spark, data_dir), LOGISTIC_PREFIX)
    save_bins(spark, bins, lookup, path + "-bins")

    # Scoring after loading runs in a separate session that shares nothing
    # with the fitting one but the files.
    fresh = spark.newSession()
    loaded_model = models.load_model(path, fresh)
    loaded_bins, loaded_lookup = load_saved_bins(fresh, path + "-bins")
    encoded = scorecard.model_matrix(fresh.read.parquet(staged), loaded_bins, loaded_lookup)
    rescored = models.predict(loaded_model, models.model_input(encoded, MODEL_FEATURES), ["TransactionId"])
    rescored.write.parquet(path + "-rescored")

    loaded = spark.read.parquet(path + "-rescored").select(
        "TransactionId", F.col("probability").alias("probability_loaded"))
    return (saved.select("TransactionId", F.col("probability").alias("probability_saved"))
                 .join(loaded, "TransactionId")
                 .withColumn("same", F.col("probability_saved") == F.col("probability_loaded")))


def saved_logistic_model(spark: SparkSession, data_dir: str) -> str:
    """Path of the newest logistic model saved for this data folder; one is
    trained on the history and saved first when there is none."""
    folder = models_dir(spark, data_dir)
    name = models.newest_model(list_names(spark, folder), LOGISTIC_PREFIX)
    if name is not None:
        return os.path.join(folder, name)
    model = _fit_logistic(model_matrix_with_split(spark, data_dir))
    return models.save_model(model, folder, LOGISTIC_PREFIX)


# What the risk label is not made from: nothing here follows from Recency,
# Frequency, Monetary, Stability or RiskScore.
LEAKAGE_FREE_FEATURES = ["Amount", "Amount_woe", "ProviderId_woe", "ProductId_woe", "PricingStrategy_woe"]
LEAKAGE_FREE_PREFIX = "leakage_free_model"


def leakage_free_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features that the label is not made from, split by customer, with weights
    of evidence counted on the training rows only."""
    labelled = scorecard.staged_labelled(spark, data_dir)
    split = sampling.grouped_split(labelled, seed=SPLIT_SEED).select("TransactionId", "split")
    rows = materialize(labelled.join(split, "TransactionId"), "split_by_customer")
    bins = [b for b in scorecard.supplied_bins(spark, data_dir) if f"{b.variable}_woe" in LEAKAGE_FREE_FEATURES]
    lookup = woe.woe_lookup(woe.woe_table(rows.where("split = 'train'"), bins))
    encoded = woe.woe_apply(rows, bins, lookup, keep=["TransactionId", "CustomerId", "split", "Amount", F.col("RiskLabel").alias(TARGET)])
    return materialize(models.model_input(encoded, LEAKAGE_FREE_FEATURES), "leakage_free_matrix")


def train_leakage_free_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and judge a logistic model that sees neither the values its label
    is made from nor any customer of the test rows.

    The model and its per-row probabilities are saved apart from the scoring
    model, so scoring jobs never pick it up.
    """
    matrix = leakage_free_matrix(spark, data_dir)
    model = _fit_logistic(matrix, LEAKAGE_FREE_FEATURES)
    path = models.save_model(model, os.path.join(models_dir(spark, data_dir), "leakage-free"), LEAKAGE_FREE_PREFIX)
    models.predict(model, matrix, ["TransactionId", "split", F.col(TARGET).cast("int").alias(TARGET)]).write.parquet(f"{path}-predictions")
    return metrics.quality_report(spark.read.parquet(f"{path}-predictions"))
