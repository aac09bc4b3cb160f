"""L1-penalised logistic regression by a proximal Newton method, as pipeline stages.

The rows are kept in the executors' memory, on disk where that is full. Each pass
over them is one Spark job that returns the loss, its gradient and its second
derivatives, a few numbers per task. With them the driver minimises a
quadratic model of the objective with the penalty by coordinate descent. Some
twenty passes reach the optimum, also where the classes hardly overlap and
features differ in scale by many powers of ten.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle, keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasProbabilityCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Workers need not have this package installed: ship this module's code with its functions.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: The fit ends when a step would lower the objective by less than this share.
TOLERANCE = 1e-7
MOST_PASSES = 200


def penalised_step(weights: np.ndarray, gradient: np.ndarray, curvature: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    """The step that minimises ``gradient . d + d . curvature . d / 2 + penalty . |weights + d|``.

    Where the signs of the weights are known, the minimum solves a linear system.
    So the signs are searched: towards the solution for the present ones, each
    weight that would change its sign is tried at 0, and the best point is kept.
    When that is reached, the zero weight with the steepest slope joins in. Every
    round lowers the value, so no signs come up twice.
    """
    size = np.sqrt(np.diag(curvature))  # in these units all curvatures are 1, which keeps the systems well scaled
    bends, cost, new = curvature / np.outer(size, size), penalty / size, weights * size
    slope = gradient / size - bends @ new
    value = lambda u: slope @ u + u @ bends @ u / 2 + cost @ np.abs(u)
    signs, live = np.sign(new), (new != 0) | (cost == 0)
    for _ in range(100 * len(new)):
        goal = np.zeros(len(new))
        goal[live] = np.linalg.solve(bends[np.ix_(live, live)], -(slope + cost * signs)[live])
        crossing = np.flatnonzero(live & (cost > 0) & (new * goal < 0))
        points = [goal]
        for j in crossing:
            point = new + new[j] / (new[j] - goal[j]) * (goal - new)
            point[j] = 0.0
            points.append(point)
        best = min(points, key=value)
        settled = best is goal and not len(crossing)
        if not settled and value(best) >= value(new):
            break
        new = best
        if not settled:
            signs, live = np.sign(new), (new != 0) | (cost == 0)
            continue
        pull = np.where(live, 0.0, np.abs(slope + bends @ new) - cost)
        if pull.max() <= 1e-9 * (1 + cost.max()):
            break
        joins = pull.argmax()
        live[joins], signs[joins] = True, -np.sign((slope + bends @ new)[joins])
    return new / size - weights


def _totals(blocks: RDD, of) -> np.ndarray:
    """The sum over all rows of what ``of`` returns for a block of features and labels."""
    def add(part: Iterator[tuple[bytes, bytes]]) -> Iterator[np.ndarray]:
        total = 0
        for features, labels in part:
            y = np.frombuffer(labels)
            total = total + of(np.frombuffer(features).reshape(len(y), -1), y)
        if np.ndim(total):
            yield total

    return np.sum(blocks.mapPartitions(add).collect(), axis=0)


class _Settings(HasFeaturesCol, HasLabelCol, HasProbabilityCol):
    c = Param(Params._dummy(), "c", "weight of the summed log loss against the sum of absolute weights", TypeConverters.toFloat)


class SparseLogisticModel(Model, _Settings, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the probabilities of class 0 and 1, by built-in functions alone."""

    weights = Param(Params._dummy(), "weights", "weight of each feature", TypeConverters.toListFloat)
    bias = Param(Params._dummy(), "bias", "log odds of class 1 where all features are 0", TypeConverters.toFloat)

    @property
    def coefficients(self) -> list[float]:
        return self.getOrDefault(self.weights)

    @property
    def intercept(self) -> float:
        return self.getOrDefault(self.bias)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features = vector_to_array(F.col(self.getFeaturesCol()))
        odds = F.lit(self.intercept)
        for place, weight in enumerate(self.coefficients):
            if weight:
                odds = odds + features[place] * F.lit(weight)
        high = F.lit(1.0) / (F.lit(1.0) + F.exp(-odds))
        return dataset.withColumn(self.getProbabilityCol(), array_to_vector(F.array(F.lit(1.0) - high, high)))


class SparseLogisticRegression(Estimator, _Settings, DefaultParamsReadable, DefaultParamsWritable):
    """Minimises the sum of absolute weights plus ``c`` times the summed log loss; the bias is free.

    Columns are scaled for the fit and their penalties with them, so the
    objective is that of the features as they are.
    """

    @keyword_only
    def __init__(self, *, featuresCol: str = "features", labelCol: str = "label", c: float = 1.0) -> None:
        super().__init__()
        self._setDefault(c=1.0)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> SparseLogisticModel:
        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                yield pa.RecordBatch.from_pydict({"x": [batch.column(0).flatten().to_numpy().tobytes()], "y": [batch.column(1).to_numpy().tobytes()]})

        rows = dataset.select(vector_to_array(F.col(self.getFeaturesCol())), F.col(self.getLabelCol()).cast("double"))
        packed = rows.mapInArrow(pack, "x binary, y binary").rdd
        blocks = packed.map(lambda row: (bytes(row.x), bytes(row.y))).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return self._copyValues(self._minimised(blocks))
        finally:
            blocks.unpersist()

    def _minimised(self, blocks: RDD) -> SparseLogisticModel:
        n, ones, *sums = _totals(blocks, lambda x, y: np.concatenate([[len(y), y.sum()], x.sum(axis=0)]))
        mean = np.array(sums) / n
        spread = np.sqrt(_totals(blocks, lambda x, y: ((x - mean) ** 2).sum(axis=0)) / n)
        scale = np.where(spread > 0, spread, 1.0)
        c = self.getOrDefault(self.c)
        upper = np.triu_indices(len(mean) + 1)

        def at(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
            def derivatives(x: np.ndarray, y: np.ndarray) -> np.ndarray:
                x = np.hstack([(x - mean) / scale, np.ones((len(y), 1))])
                odds = x @ weights
                tail = np.exp(-np.abs(odds))
                high = np.where(odds >= 0, 1.0, tail) / (1 + tail)
                bends = (x * (high * (1 - high))[:, None]).T @ x
                return np.concatenate([[(np.log1p(tail) + np.maximum(odds, 0) - y * odds).sum()], x.T @ (high - y), bends[upper]])

            loss, *rest = c * _totals(blocks, derivatives)
            bends = np.zeros((len(weights), len(weights)))
            bends[upper] = rest[len(weights):]
            bends += np.triu(bends, 1).T + np.diag(np.diag(bends) * 1e-10 + 1e-12)
            return loss + penalty @ np.abs(weights), np.array(rest[:len(weights)]), bends

        penalty = np.append(1 / scale, 0.0)
        weights = np.append(np.zeros(len(mean)), np.log(ones / (n - ones)))
        value, gradient, bends = at(weights)
        for _ in range(MOST_PASSES):
            step = penalised_step(weights, gradient, bends, penalty)
            gain = -(gradient @ step + penalty @ (np.abs(weights + step) - np.abs(weights)))
            if gain <= TOLERANCE * value:
                break
            share = 1.0
            while (found := at(weights + share * step))[0] > value - 1e-4 * share * gain and share > 1e-9:
                share /= 2
            weights = weights + share * step
            value, gradient, bends = found
        unscaled = weights[:-1] / scale
        model = SparseLogisticModel()
        return model._set(weights=unscaled.tolist(), bias=float(weights[-1] - unscaled @ mean))
