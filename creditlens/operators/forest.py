"""Random forests grown level by level from counts per node and bin, as pipeline stages.

Features are cut into at most 32 bins. Rows that agree in all bins and in the label are
the same to every tree, so each such kind of row is held once, with its number of rows.
Each level of all trees takes one pass over the kinds: every task counts its rows per
tree, node, feature and bin, the counts are summed per tree, and the split that lowers
the Gini impurity most is kept. What a
node is split by depends neither on the depth that the tree may still reach nor, as
long as the leaves stay large enough, on the smallest leaf. So a search grows its
deepest trees once, reads shallower ones off them, and counts trees that different
leaf sizes have in common a single time. Only rows in nodes that hold both classes are
counted, as no other node can be split.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext, cloudpickle, keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector, Vectors
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasProbabilityCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.session import materialize

# Workers need not have this package installed: ship this module's code with its functions.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BINS = 32
#: Rows that the places of the bins' edges are read from, about.
EDGE_ROWS = 100_000
#: Bytes of counts that a task holds at a time; more trees take another pass.
COUNT_BYTES = 128 << 20
#: Kinds of rows in a block, about.
BLOCK_KINDS = 4_000
#: Blocks that are counted together, which saves adding up many small counts.
BLOCKS_AT_ONCE = 8
#: The fold of a forest that learns from all rows.
ALL_ROWS = -1


@dataclass
class Trees:
    """Trees as arrays of (tree, node); the children of node i are 2i + 1 and 2i + 2."""

    feature: np.ndarray  # -1: a leaf
    edge: np.ndarray  # rows in a higher bin go right
    counts: np.ndarray  # rows of class 0 and 1
    gain: np.ndarray

    @classmethod
    def stumps(cls, trees: int, depth: int) -> Trees:
        shape = (trees, 2 ** (depth + 1) - 1)
        return cls(np.full(shape, -1, np.int16), np.zeros(shape, np.int16), np.zeros((*shape, 2)), np.zeros(shape))

    def up_to(self, depth: int) -> Trees:
        """The same trees, not grown beyond ``depth``."""
        nodes = 2 ** (depth + 1) - 1
        feature = self.feature[:, :nodes].copy()
        feature[:, nodes // 2:] = -1
        return Trees(feature, self.edge[:, :nodes], self.counts[:, :nodes], self.gain[:, :nodes])

    def pruned(self) -> Trees:
        """The same trees without splits whose two leaves vote for the same class."""
        feature, high = self.feature.copy(), self.shares() > 0.5
        for node in range(feature.shape[1] // 2 - 1, -1, -1):
            left, right = 2 * node + 1, 2 * node + 2
            feature[(feature[:, left] < 0) & (feature[:, right] < 0) & (high[:, left] == high[:, right]), node] = -1
        return Trees(feature, self.edge, self.counts, self.gain)

    def shares(self) -> np.ndarray:
        """The share of class 1 in each node."""
        return self.counts[..., 1] / np.maximum(self.counts.sum(axis=-1), 1)

    def shares_by_end(self, depth: int) -> np.ndarray:
        """The class-1 share of the leaf above each node at ``depth``, which may lie below these trees."""
        shares, levels = self.shares(), self.feature.shape[1].bit_length() - 1
        found = shares[:, :1]
        for level in range(levels):
            above, below = slice(2 ** level - 1, 2 ** (level + 1) - 1), slice(2 ** (level + 1) - 1, 2 ** (level + 2) - 1)
            found = np.where(np.repeat(self.feature[:, above] >= 0, 2, axis=1), shares[:, below], np.repeat(found, 2, axis=1))
        return np.repeat(found, 2 ** (depth - levels), axis=1)


def bin_edges(sample: np.ndarray) -> list[list[float]]:
    """Per feature, the edges between its values, or between 32 bins of about as many rows."""
    edges = []
    for column in sample.T:
        values, counts = np.unique(column, return_counts=True)
        places = np.arange(len(values) - 1)
        if len(values) > BINS:
            even = np.searchsorted(np.cumsum(counts), len(column) * np.arange(1, BINS) / BINS)
            places = np.unique(np.minimum(even, len(values) - 2))
        edges.append((values[places] / 2 + values[places + 1] / 2).tolist())
    return edges


def binned(rows: np.ndarray, edges: Sequence[Sequence[float]]) -> np.ndarray:
    return np.column_stack([np.searchsorted(e, column) for e, column in zip(edges, rows.T)]).astype(np.uint8)


def votes(bins: np.ndarray, feature: np.ndarray, edge: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """The mean over the trees of the class-1 share of the leaf where each row ends."""
    flat, start = bins.ravel(), np.arange(len(bins)) * bins.shape[1]
    total = np.zeros(len(bins))
    for splits, edges, share in zip(feature, edge, shares):
        node = np.zeros(len(bins), np.int64)
        for _ in range(len(splits).bit_length() - 1):
            by = splits[node]
            node = np.where(by < 0, node, 2 * node + 1 + (flat[start + by] > edges[node]))
        total += share[node]
    return total / len(feature)


def binned_blocks(rows: DataFrame, edges: Sequence[Sequence[float]], folds: int) -> DataFrame:
    """Rows of (features, label, fold) as written blocks: bins of one byte each and the
    label, once per kind of row, with its number of rows in every fold."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            x = binned(batch.column(0).flatten().to_numpy().reshape(len(batch), -1), edges)
            bins = pa.FixedSizeBinaryArray.from_buffers(pa.binary(x.shape[1]), len(x), [None, pa.py_buffer(np.ascontiguousarray(x))])
            yield pa.RecordBatch.from_arrays([bins.cast(pa.binary()), batch.column(1), batch.column(2)], ["x", "y", "fold"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(filter(len, batches)):
            yield pa.RecordBatch.from_pydict({
                "block": [TaskContext.get().partitionId() << 32 | number], "x": [b"".join(batch.column(0).to_pylist())],
                "y": [batch.column(1).to_numpy().astype(np.uint8).tobytes()], "often": [batch.column(2).flatten().to_numpy().tobytes()]})

    often = F.array(*[F.count_if(F.col("fold") == fold) for fold in range(folds)])
    kinds = materialize(rows.mapInArrow(cut, "x binary, y int, fold int").groupBy("x", "y").agg(often.alias("often")), "forest_kinds")
    dealt = kinds.repartition(kinds.count() // BLOCK_KINDS + 1, "x", "y").sortWithinPartitions("x", "y")
    return materialize(dealt.mapInArrow(pack, "block long, x binary, y binary, often binary"), "forest_rows")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for row in range(len(batch)):
            block, x, y, often = (column[row].as_py() for column in batch.columns)
            yield block, np.frombuffer(x, np.uint8).reshape(len(y), -1), np.frombuffer(y, np.uint8), np.frombuffer(often, np.int64).reshape(len(y), -1)


def _best_splits(counts: np.ndarray, leaf: int) -> np.ndarray:
    """Per node: place of the feature, edge, gain, and both classes' rows on the left and in all."""
    left = counts.cumsum(axis=2)[:, :, :-1].astype(float)
    whole = counts.sum(axis=2)[:, :, None].astype(float)
    right = whole - left
    impurity = lambda c: c.sum(axis=-1) - (c ** 2).sum(axis=-1) / np.maximum(c.sum(axis=-1), 1)
    gain = impurity(whole) - impurity(left) - impurity(right)
    gain[np.minimum(left.sum(axis=-1), right.sum(axis=-1)) < leaf] = 0.0
    best = gain.reshape(len(counts), -1).argmax(axis=1)
    node, (place, edge) = np.arange(len(counts)), np.divmod(best, BINS - 1)
    return np.column_stack([place, edge, gain[node, place, edge], left[node, place, edge], whole[node, 0, 0]])


def _level_splits(blocks: DataFrame, level: int, todo: list[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]], chosen: np.ndarray,
                  leaves: Sequence[int], seed: int) -> dict[tuple[int, int], np.ndarray]:
    """The best splits of one level's nodes by (place in ``todo``, leaf size); ``todo`` has
    the fold, number, features and edges of each tree, and which nodes to split."""
    tried = chosen.shape[2]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, ways = [], []
        for *_, nodes in todo:
            totals.append(np.zeros(len(nodes) * tried * BINS * 2, np.int64))
            place = np.full(2 ** (level + 1) - 1, -1)
            place[nodes] = np.arange(len(nodes))
            leads = place >= 0  # whether a node to split lies below, or is this one
            for above in range(level - 1, -1, -1):
                leads[2 ** above - 1:2 ** (above + 1) - 1] = leads[2 ** (above + 1) - 1:2 ** (above + 2) - 1].reshape(-1, 2).any(axis=1)
            ways.append((place, leads))
        for some in batched(_blocks(batches), BLOCKS_AT_ONCE):
            blocks_held, xs, ys, numbers = zip(*some)
            x, y, often = np.concatenate(xs), np.concatenate(ys), [(n, n > 0) for n in numbers]
            flat, cells, width, drawn_for, placed_for = x.ravel(), (2 * x + y[:, None]).ravel(), x.shape[1], None, None
            for total, (place, leads), (left_out, tree, feature, edge, _) in zip(totals, ways, todo):
                if drawn_for != tree:
                    # How often a row is drawn into a tree follows a Poisson distribution of mean 1, and n alike rows together one of mean n.
                    drawn_for, drawn = tree, np.zeros((len(y), numbers[0].shape[1]), np.int64)
                    drawn[np.concatenate([held for _, held in often])] = np.concatenate(
                        [np.random.default_rng([seed, tree, block]).poisson(n[held]) for block, (n, held) in zip(blocks_held, often)])
                    whole = drawn.sum(axis=1)
                    seen = np.flatnonzero(whole)
                if placed_for != (splits := (tree, feature.tobytes(), edge.tobytes())):
                    placed_for, row, node = splits, seen, np.zeros(len(seen), np.int64)
                    for _ in range(level):
                        node = 2 * node + 1 + (flat.take(row * width + feature.take(node)) > edge.take(node))
                        on = np.flatnonzero(leads.take(node))
                        row, node = row.take(on), node.take(on)
                    first_cell = (place.take(node) * tried + np.arange(tried)[:, None]) * (BINS * 2)
                    cell = (first_cell + cells.take(row * width + chosen[tree].take(node, axis=0).T)).ravel()
                weight = (whole if left_out == ALL_ROWS else whole - drawn[:, left_out]).take(row).astype(float)
                total += np.bincount(cell, np.tile(weight, tried), len(total)).astype(np.int64)
        for place, counts in enumerate(totals):
            yield pa.RecordBatch.from_pydict({"place": [place], "counts": [counts.tobytes()]})

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        counts = sum(np.frombuffer(c, np.int64) for c in group["counts"]).reshape(-1, tried, BINS, 2)
        return pd.DataFrame({"place": group["place"].iloc[0], "leaf": leaves, "splits": [_best_splits(counts, leaf).tobytes() for leaf in leaves]})

    found = blocks.mapInArrow(count, "place long, counts binary").groupBy("place").applyInPandas(choose, "place long, leaf long, splits binary")
    return {(r.place, r.leaf): np.frombuffer(r.splits).reshape(len(todo[r.place][-1]), -1) for r in found.collect()}


def grow(blocks: DataFrame, features: int, trees: int, depth: int, tried: int, leaves: Sequence[int], folds: Sequence[int], seed: int) -> dict[tuple[int, int], Trees]:
    """One forest per (fold left out, smallest leaf), all grown together."""
    chosen = np.stack([np.random.default_rng([seed, tree]).random((2 ** depth - 1, features)).argsort(axis=1)[:, :tried] for tree in range(trees)])
    forests = {(fold, leaf): Trees.stumps(trees, depth) for fold in folds for leaf in leaves}
    for level in range(depth):
        now = slice(2 ** level - 1, 2 ** (level + 1) - 1)
        alike: dict[tuple, list[int]] = {}
        open_nodes: dict[tuple, np.ndarray] = {}  # of all forests with the same tree so far
        for tree in range(trees):
            for (fold, leaf), forest in forests.items():
                mixed = np.full(1, True) if level == 0 else (forest.counts[tree, now] > 0).all(axis=1)
                if mixed.any():
                    splits = forest.feature[tree, :now.start].tobytes() + forest.edge[tree, :now.start].tobytes()
                    alike.setdefault((fold, tree, splits), []).append(leaf)
                    open_nodes[tree, splits] = open_nodes.get((tree, splits), False) | mixed
        if not alike:
            break
        ordered = sorted(alike.items(), key=lambda item: item[0][1:])  # forests with the same tree so far place their rows once
        at_once = max(1, COUNT_BYTES // (max(nodes.sum() for nodes in open_nodes.values()) * tried * BINS * 2 * 8))
        for begin in range(0, len(ordered), at_once):
            part = ordered[begin:begin + at_once]
            todo = [(fold, tree, forests[fold, own[0]].feature[tree, :now.start], forests[fold, own[0]].edge[tree, :now.start],
                     np.flatnonzero(open_nodes[tree, splits]) + now.start) for (fold, tree, splits), own in part]
            best = _level_splits(blocks, level, todo, chosen, leaves, seed)
            for place, ((fold, tree, _), own) in enumerate(part):
                for leaf in own:
                    forest, splits = forests[fold, leaf], best[place, leaf]
                    if level == 0:
                        forest.counts[tree, 0] = splits[0, 5:]
                    grown = splits[:, 2] > 1e-9 * splits[:, 5:].sum(axis=1)
                    node, splits = todo[place][-1][grown], splits[grown]
                    forest.feature[tree, node] = chosen[tree, node, splits[:, 0].astype(int)]
                    forest.edge[tree, node], forest.gain[tree, node] = splits[:, 1], splits[:, 2]
                    forest.counts[tree, 2 * node + 1], forest.counts[tree, 2 * node + 2] = splits[:, 3:5], splits[:, 5:] - splits[:, 3:5]
    return forests


def accuracies(blocks: DataFrame, forests: dict[tuple[int, int], Trees], depths: Sequence[int]) -> dict[tuple[int, int, int], float]:
    """Share of right predictions on the fold left out, by (fold, smallest leaf, depth).

    A row goes once through each tree, to its deepest level. Where it ends tells its leaf
    in the shallower trees too.
    """
    deepest = max(depths)
    judged: dict[int, tuple[list, dict]] = {}  # by fold: what is judged, and by tree and splits the shares that each of them gives
    for (fold, leaf), forest in forests.items():
        if fold != ALL_ROWS:
            settings, passes = judged.setdefault(fold, ([], {}))
            trees, by_depth = forest.up_to(deepest), [forest.up_to(depth).pruned().shares_by_end(deepest) for depth in depths]
            inner = slice(0, 2 ** deepest - 1)
            for tree, (feature, edge) in enumerate(zip(trees.feature[:, inner], trees.edge[:, inner])):
                # Rows pass a leaf on its left.
                feature, edge = np.maximum(feature, 0), np.where(feature < 0, BINS, edge)
                shares = passes.setdefault((tree, feature.tobytes(), edge.tobytes()), (feature, edge, []))[2]
                shares += [(len(settings) + place, by_end[tree]) for place, by_end in enumerate(by_depth)]
            settings += [(leaf, depth) for depth in depths]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, x, y, often in _blocks(batches):
            for fold, (settings, passes) in judged.items():
                own = often[:, fold] > 0
                flat, start, n = x[own].ravel(), np.arange(own.sum()) * x.shape[1], often[own, fold]
                total = np.zeros((len(settings), len(n)))
                for feature, edge, shares in passes.values():
                    node = np.zeros(len(n), np.int64)
                    for _ in range(deepest):
                        node = 2 * node + 1 + (flat.take(start + feature.take(node)) > edge.take(node))
                    node -= len(feature)
                    for place, by_end in shares:
                        total[place] += by_end.take(node)
                right = (total / trees_in_all > 0.5) == y[own]
                yield pa.RecordBatch.from_pydict({"fold": [fold] * len(settings), "leaf": [leaf for leaf, _ in settings], "depth": [depth for _, depth in settings],
                                                  "n_right": (right @ n).tolist(), "n": [int(n.sum())] * len(settings)})

    trees_in_all = len(next(iter(forests.values())).feature)
    sums = blocks.mapInArrow(judge, "fold long, leaf long, depth long, n_right long, n long").groupBy("fold", "leaf", "depth").agg(
        F.try_divide(F.sum("n_right"), F.sum("n")).alias("accuracy"))
    return {(r.fold, r.leaf, r.depth): r.accuracy for r in sums.collect() if r.accuracy is not None}


class _Columns(HasFeaturesCol, HasLabelCol, HasProbabilityCol):
    pass


class HistogramForestModel(Model, _Columns, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the probabilities of class 0 and 1: the mean class shares of the leaves that a row ends in."""

    edges = Param(Params._dummy(), "edges", "edges of each feature's bins", TypeConverters.identity)
    splits = Param(Params._dummy(), "splits", "per tree, the feature that splits each node, or -1", TypeConverters.identity)
    cuts = Param(Params._dummy(), "cuts", "per tree, the last bin that goes left at each node", TypeConverters.identity)
    leaves = Param(Params._dummy(), "leaves", "per tree, the share of class 1 in each node", TypeConverters.identity)
    gains = Param(Params._dummy(), "gains", "importance of each feature", TypeConverters.toListFloat)
    maxDepth = Param(Params._dummy(), "maxDepth", "levels of splits, at most", TypeConverters.toInt)

    @classmethod
    def of(cls, forest: Trees, edges: list[list[float]]) -> HistogramForestModel:
        forest = forest.pruned()
        gains = np.zeros((len(forest.feature), len(edges)))
        tree, node = np.nonzero(forest.feature >= 0)
        np.add.at(gains, (tree, forest.feature[tree, node]), forest.gain[tree, node])
        gains = (gains / np.where(gains.any(axis=1), gains.sum(axis=1), 1)[:, None]).sum(axis=0)
        return cls()._set(edges=edges, splits=forest.feature.tolist(), cuts=forest.edge.tolist(), leaves=forest.shares().tolist(),
                          gains=(gains / (gains.sum() or 1)).tolist(), maxDepth=forest.feature.shape[1].bit_length() - 1)

    @property
    def getNumTrees(self) -> int:
        return len(self.getOrDefault(self.splits))

    @property
    def featureImportances(self) -> DenseVector:
        return Vectors.dense(self.getOrDefault(self.gains))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        edges, *trees = (self.getOrDefault(p) for p in (self.edges, self.splits, self.cuts, self.leaves))
        trees = [np.array(t) for t in trees]

        def share(features: pd.Series) -> pd.Series:
            return pd.Series(votes(binned(np.stack(features), edges), *trees) if len(features) else [], dtype=float)

        high = F.pandas_udf(share, "double")(vector_to_array(F.col(self.getFeaturesCol())))
        scored = dataset.withColumn(self.getProbabilityCol(), high)
        return scored.withColumn(self.getProbabilityCol(), array_to_vector(F.array(1 - F.col(self.getProbabilityCol()), F.col(self.getProbabilityCol()))))


def prepared(rows: DataFrame, features: str, label: str, fold: str | None = None) -> tuple[DataFrame, list[list[float]]]:
    """Blocks of binned rows, and the edges of the bins."""
    data = materialize(rows.select(vector_to_array(F.col(features)).alias("x"), F.col(label).cast("int").alias("y"),
                                   (F.col(fold) if fold else F.lit(0)).cast("int").alias("fold")), "forest_input")
    n, last = data.agg(F.count(F.lit(1)), F.max("fold")).first()
    share = min(1.0, EDGE_ROWS / max(1, n))
    sample = data.select("x") if share == 1 else data.select("x").sample(share, seed=0)
    edges = bin_edges(np.array([row.x for row in sample.collect()]))
    return binned_blocks(data, edges, (last or 0) + 1), edges


class HistogramForest(Estimator, _Columns, DefaultParamsReadable, DefaultParamsWritable):
    """Fits a forest of two classes, each tree on rows drawn with repetition."""

    trees = Param(Params._dummy(), "trees", "number of trees", TypeConverters.toInt)
    depth = Param(Params._dummy(), "depth", "levels of splits, at most", TypeConverters.toInt)
    min_leaf = Param(Params._dummy(), "min_leaf", "rows in a leaf, at least", TypeConverters.toInt)
    tried = Param(Params._dummy(), "tried", "features tried per split", TypeConverters.toInt)
    seed = Param(Params._dummy(), "seed", "seed of all random choices", TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, featuresCol: str = "features", labelCol: str = "label", trees: int = 200, depth: int = 5, min_leaf: int = 1,
                 tried: int = 1, seed: int = 42) -> None:
        super().__init__()
        self._setDefault(trees=200, depth=5, min_leaf=1, tried=1, seed=42)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> HistogramForestModel:
        trees, depth, leaf, tried, seed = (self.getOrDefault(p) for p in (self.trees, self.depth, self.min_leaf, self.tried, self.seed))
        blocks, edges = prepared(dataset, self.getFeaturesCol(), self.getLabelCol())
        forest = grow(blocks, len(edges), trees, depth, tried, [leaf], [ALL_ROWS], seed)[ALL_ROWS, leaf]
        return self._copyValues(HistogramForestModel.of(forest, edges))
