"""Model fitting, prediction, search and persistence as Spark ML pipelines.

Fitting is distributed: logistic regression adds up derivatives over the
partitions (:mod:`creditlens.operators.logistic`), and random forests grow all
trees level by level from counts per node (:mod:`creditlens.operators.forest`).
Only model parameters and small samples reach the driver.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import statistics
import time
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.operators import forest
from creditlens.operators.logistic import SparseLogisticRegression

FEATURES = "features"

# The forest search grid: depth, minimum leaf size and features per split.
GRID_DEPTHS = [3, 5, 7]
GRID_MIN_LEAF = [1, 2, 5]
GRID_MAX_FEATURES = ["sqrt", "log2"]


def model_input(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Features as doubles; a missing raw value enters the model as 0.

    WoE columns already carry missing values in their own bin, so the fill
    only touches raw columns such as Amount.
    """
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in features})


def require_two_classes(df: DataFrame, label: str) -> None:
    """Fail clearly when the rows to fit on hold fewer than two label values."""
    classes = df.where(F.col(label).isNotNull()).select(label).distinct().limit(2).count()
    if classes < 2:
        raise ValueError(f"cannot fit a classifier: '{label}' has {classes} distinct value(s) in the training rows")


def logistic_pipeline(features: Sequence[str], label: str, c: float = 0.9) -> Pipeline:
    """L1 logistic regression: least ``|w|_1 + C * sum(log loss)``, features unscaled."""
    assembler = VectorAssembler(inputCols=list(features), outputCol=FEATURES)
    return Pipeline(stages=[assembler, SparseLogisticRegression(featuresCol=FEATURES, labelCol=label, c=c)])


def forest_pipeline(features: Sequence[str], label: str, trees: int = 200, depth: int = 5, min_leaf: int = 5,
                    max_features: str = "sqrt", seed: int = 42) -> Pipeline:
    assembler = VectorAssembler(inputCols=list(features), outputCol=FEATURES)
    return Pipeline(stages=[assembler, forest.HistogramForest(featuresCol=FEATURES, labelCol=label, trees=trees, depth=depth, min_leaf=min_leaf,
                                                              tried=features_per_split(max_features, len(features)), seed=seed)])


def predict(model: PipelineModel, df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Class-1 probability and the hard prediction (probability above 0.5)."""
    scored = model.transform(df)
    prob = vector_to_array(F.col("probability")).getItem(1)
    return scored.select(*keep, prob.alias("probability"),
                         F.when(prob > 0.5, 1).otherwise(0).cast("int").alias("prediction"))


def coefficients(model: PipelineModel, features: Sequence[str]) -> list[tuple[str, float]]:
    """(feature, weight) pairs of a fitted logistic pipeline, intercept last."""
    lr = model.stages[-1]
    return [*zip(features, [float(w) for w in lr.coefficients]), ("(intercept)", float(lr.intercept))]


def importances(model: PipelineModel, features: Sequence[str]) -> list[tuple[str, float]]:
    imp = model.stages[-1].featureImportances.toArray()
    return [(f, float(imp[i])) for i, f in enumerate(features)]


def features_per_split(name: str, n_features: int) -> int:
    """How many features a forest tries per split under ``sqrt`` or ``log2``."""
    return math.ceil(math.sqrt(n_features)) if name == "sqrt" else max(1, math.ceil(math.log2(n_features)))


def grid_search(train: DataFrame, features: Sequence[str], label: str, fold_col: str,
                trees: int = 200, seed: int = 42, folds: int = 5):
    """Cross-validate every forest setting on the given folds by accuracy.

    The forests of all folds, leaf sizes and depths grow together, and with them
    those of all rows (:mod:`creditlens.operators.forest`). Settings that try
    equally many features per split are the same forest, reported under every
    name. Returns (rows of (depth, min_leaf, max_features, mean_accuracy)), the
    index of the best setting and the best setting fitted on all rows. Rows are
    ordered by depth, leaf size, then sqrt before log2, so the first best one is
    also the preferred one on ties.
    """
    assembler = VectorAssembler(inputCols=list(features), outputCol=FEATURES)
    blocks, edges = forest.prepared(assembler.transform(train), FEATURES, label, fold_col)
    tried = {name: features_per_split(name, len(features)) for name in GRID_MAX_FEATURES}
    grown, accuracy = {}, {}
    for n in sorted(set(tried.values())):
        grown[n] = forest.grow(blocks, len(features), trees, max(GRID_DEPTHS), n, GRID_MIN_LEAF, [*range(folds), forest.ALL_ROWS], seed)
        accuracy[n] = forest.accuracies(blocks, grown[n], GRID_DEPTHS)
    mean = lambda n, leaf, depth: statistics.fmean(a for (_, size, levels), a in accuracy[n].items() if (size, levels) == (leaf, depth))
    rows = [(depth, leaf, name, mean(tried[name], leaf, depth))
            for depth in GRID_DEPTHS for leaf in GRID_MIN_LEAF for name in GRID_MAX_FEATURES]
    best = max(range(len(rows)), key=lambda i: (rows[i][3], -i))
    depth, leaf, name, _ = rows[best]
    model = forest.HistogramForestModel.of(grown[tried[name]][forest.ALL_ROWS, leaf].up_to(depth), edges)
    return rows, best, PipelineModel(stages=[assembler, model])


def timestamped_name(prefix: str, when: dt.datetime | None = None) -> str:
    """``{prefix}-dd-mm-YYYY-HH-MM-SS-00``, the save time in the name."""
    when = when or dt.datetime.now()
    return f"{prefix}-{when.strftime('%d-%m-%Y-%H-%M-%S')}-00"


def save_model(model: PipelineModel, folder: str, prefix: str, attempts: int = 5) -> str:
    """Save a fitted pipeline under a timestamped name in ``folder``; return the path.

    Names have one-second resolution; when the name is taken, the save waits
    for the next second rather than overwrite another model.
    """
    for attempt in range(attempts):
        path = os.path.join(folder, timestamped_name(prefix))
        try:
            model.write().save(path)
            return path
        except Exception:
            if attempt == attempts - 1:
                raise
            time.sleep(1.0)
    return path


def load_model(path: str, spark: SparkSession | None = None) -> PipelineModel:
    """Load a saved pipeline, in the given session or else the active one."""
    reader = PipelineModel.read()
    return (reader.session(spark) if spark else reader).load(path)


def saved_at(name: str, prefix: str) -> dt.datetime | None:
    """Save time encoded in a timestamped model name, or None for other names."""
    if not name.startswith(prefix + "-") or not name.endswith("-00"):
        return None
    try:
        return dt.datetime.strptime(name[len(prefix) + 1:-3], "%d-%m-%Y-%H-%M-%S")
    except ValueError:
        return None


def newest_model(names: Sequence[str], prefix: str) -> str | None:
    """The most recently saved model name among ``names``."""
    dated = [(saved_at(n, prefix), n) for n in names]
    dated = [(t, n) for t, n in dated if t is not None]
    return max(dated)[1] if dated else None
