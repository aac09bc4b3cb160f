"""Approximate nearest neighbours by a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then stored under its
leaf. A query walks the tree best bin first: a priority queue always opens the
branch whose centre is nearest. How many leaves it visits is calibrated: the
number grows until sampled queries find the wanted share of their true
neighbours.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.session import materialize

#: Vectors the tree and its calibration are fitted on, at most; children per node; sampled vectors per leaf.
SAMPLE, BRANCHES, LEAF_SAMPLE = 20_000, 8, 64

#: Vectors of one leaf that are searched in one task at once.
BLOCK = 20_000


@dataclass
class Node:
    """``centres`` of the children; a leaf has none and a number instead."""

    centres: np.ndarray | None = None
    children: list[Node] = field(default_factory=list)
    leaf: int = -1


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1), 0)


def _kmeans(vectors: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    centres = vectors[rng.choice(len(vectors), k, replace=False)]
    for _ in range(rounds):
        nearest = _squares(vectors, centres).argmin(1)
        filled = np.unique(nearest)
        centres = np.stack([vectors[nearest == c].mean(0) for c in filled])
    return centres


def grow_tree(vectors: np.ndarray, seed: int = 0) -> tuple[Node, int]:
    """Split the vectors by k-means until leaves are small; returns the root and the number of leaves."""
    rng, leaves = np.random.default_rng(seed), 0

    def grow(own: np.ndarray) -> Node:
        nonlocal leaves
        distinct = np.unique(own, axis=0) if len(own) > LEAF_SAMPLE else own[:1]
        if len(distinct) > 1:
            centres = _kmeans(distinct, min(BRANCHES, len(distinct)), rng)
            nearest = _squares(own, centres).argmin(1)
            if len(np.unique(nearest)) > 1:
                return Node(centres, [grow(own[nearest == c]) for c in range(len(centres))])
        leaves += 1
        return Node(leaf=leaves - 1)

    return grow(vectors), leaves


def leaf_of(root: Node, vectors: np.ndarray) -> np.ndarray:
    """The leaf that each vector falls in."""
    out = np.zeros(len(vectors), np.int64)
    todo = [(root, np.arange(len(vectors)))]
    while todo:
        node, rows = todo.pop()
        if node.centres is None:
            out[rows] = node.leaf
        elif len(rows):
            nearest = _squares(vectors[rows], node.centres).argmin(1)
            todo += [(child, rows[nearest == c]) for c, child in enumerate(node.children)]
    return out


def best_bins(root: Node, query: np.ndarray) -> Iterator[int]:
    """Leaves in the order a best-bin-first search visits them."""
    queue, pushed = [(0.0, 0, root)], 0
    while queue:
        _, _, node = heapq.heappop(queue)
        if node.centres is None:
            yield node.leaf
            continue
        for distance, child in zip(((node.centres - query) ** 2).sum(1), node.children):
            pushed += 1
            heapq.heappush(queue, (float(distance), pushed, child))


def calibrate(root: Node, vectors: np.ndarray, k: int, recall: float, queries: int = 200) -> float:
    """Share of the sample that a search must see for this recall of the true ``k`` nearest."""
    leaves = leaf_of(root, vectors)
    sizes = np.bincount(leaves)
    asked = np.linspace(0, len(vectors) - 1, min(queries, len(vectors))).astype(int)
    needed = []
    for q in asked:
        true = np.argsort(((vectors - vectors[q]) ** 2).sum(1), kind="stable")[:k + 1]
        wanted, seen = set(true.tolist()) - {int(q)}, 0
        left = np.bincount(leaves[list(wanted)], minlength=len(sizes)) if wanted else np.zeros(len(sizes), int)
        for leaf in best_bins(root, vectors[q]):
            seen += sizes[leaf]
            needed += [seen / len(vectors)] * int(left[leaf])
    return float(np.quantile(needed, recall)) if needed else 1.0


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, recall: float = 0.97, sample: int = SAMPLE) -> DataFrame:
    """The ``k`` nearest vectors of every query by Euclidean distance, its own id excepted.

    Both tables need ``vec_id`` and ``embedding``; other columns do not matter.
    Vectors that are null, zero, of another length than most in the sample, or
    that hold null or non-finite numbers take no part, nor do rows without
    ``vec_id``. Repeated ids count once per distinct vector.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the exact
    distance in double precision; ties go to the smaller ``vec_id``. A query
    gets fewer rows only if there are fewer candidates. ``sample`` bounds the
    vectors that the tree and its calibration are fitted on; all are indexed
    and can be found.
    """
    spark = vectors.sparkSession
    doubles = F.col("embedding").cast("array<double>")
    usable = (F.col("vec_id").isNotNull() & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0))
    clean = lambda rows: rows.select(F.col("vec_id").cast("long").alias("vec_id"), doubles.alias("v")).where(usable).dropDuplicates(["vec_id", "v"])
    vectors = clean(vectors)
    fitted = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).toArrow().column("v").to_pylist()
    result = "query_id long, rank int, vec_id long, score double"
    if not fitted:
        return spark.createDataFrame([], result)
    widths = np.bincount([len(x) for x in fitted])
    width = int(widths.argmax())
    points = np.array([x for x in fitted if len(x) == width])
    root, leaves = grow_tree(points)
    seen = calibrate(root, points, k, recall)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = batch.column(1).flatten().to_numpy().reshape(-1, width)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(leaf_of(root, flat).astype(np.int32))], ["vec_id", "v", "leaf"])

    stored = materialize(vectors.where(F.size("v") == width).mapInArrow(place, "vec_id long, v array<double>, leaf int"), "vectors")
    filled = np.zeros(leaves, np.int64)  # the tree's size is fixed by the sample
    for row in stored.groupBy("leaf").count().collect():
        filled[row["leaf"]] = row["count"]
    least = max(seen * filled.sum(), k + 1)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = batch.column(1).flatten().to_numpy().reshape(-1, width)
            bins = []
            for query in flat:
                found, own = 0, []
                for leaf in best_bins(root, query):
                    if found >= least:
                        break
                    found += filled[leaf]
                    own.append({"leaf": leaf, "blocks": int(-(-filled[leaf] // BLOCK))})
                bins.append(own)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(
                bins, pa.list_(pa.struct([("leaf", pa.int32()), ("blocks", pa.int32())])))], ["query_id", "q", "bins"])

    asked = (clean(queries).where(F.size("v") == width)
             .mapInArrow(visit, "query_id long, q array<double>, bins array<struct<leaf:int,blocks:int>>")
             .select("query_id", "q", F.inline("bins"))
             .select("query_id", "q", "leaf", F.explode(F.expr("if(blocks > 0, sequence(0, blocks - 1), array())")).alias("block")))
    # The tree bounds the number of leaves. Many queries are dealt to several copies of each block.
    counts = spark.createDataFrame([(i, int(-(-n // BLOCK))) for i, n in enumerate(filled)], "leaf int, blocks int")
    parts = asked.select("query_id").distinct().count() // BLOCK + 1
    asked = asked.withColumn("part", F.pmod(F.xxhash64("query_id"), F.lit(parts)))
    stored = (stored.join(F.broadcast(counts), "leaf").select(
        "leaf", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int").alias("block"), F.explode(F.expr(f"sequence(0L, {parts - 1}L)")).alias("part"), "vec_id", "v"))

    def search(asked: pa.Table, stored: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if asked.num_rows and stored.num_rows:
            ids = stored.column("vec_id").to_numpy()
            flat = stored.column("v").combine_chunks().flatten().to_numpy().reshape(-1, width)
            questions = asked.column("q").combine_chunks().flatten().to_numpy().reshape(-1, width)
            for query, question in zip(asked.column("query_id").to_pylist(), questions):
                distance = np.sqrt(((flat - question) ** 2).sum(1))
                distance[ids == query] = np.inf
                near = np.flatnonzero(distance <= np.partition(distance, min(k, len(ids)) - 1)[min(k, len(ids)) - 1])
                near = near[np.lexsort((ids[near], distance[near]))][:k]
                near = near[np.isfinite(distance[near])]
                out["query_id"] += [query] * len(near)
                out["vec_id"] += ids[near].tolist()
                out["score"] += distance[near].tolist()
        return pa.table(out, pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))

    found = (asked.groupBy("leaf", "block", "part").cogroup(stored.groupBy("leaf", "block", "part"))
             .applyInArrow(search, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
