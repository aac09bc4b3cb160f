"""Whitening of embeddings: uncorrelated components of unit variance.

Spark adds up the sums and centred products of all vectors. What reaches the
driver is one covariance matrix, whose size depends on the number of dimensions
and not on the number of vectors. There it is brought to three diagonals; the
leading eigenvalues are counted down by bisection, and inverse iteration finds
their components. Every task then projects its own vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.session import materialize

#: Eigenvalues closer than this share of the largest count as one cluster, whose components are kept at right angles.
CLUSTER = 1e-3

#: Share of the total variance below which a component is rounding error.
NO_VARIANCE = 1e-13


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and off-diagonal of a symmetric matrix after Householder reflections, and their vectors."""
    a = np.array(matrix, float)
    mirrors = []
    for k in range(len(a) - 2):
        column = a[k + 1:, k]
        length = np.copysign(np.linalg.norm(column), column[0])
        mirror = column.copy()
        mirror[0] += length
        if length:
            mirror /= np.linalg.norm(mirror)
            rest = a[k + 1:, k + 1:]
            image = rest @ mirror
            step = 2 * (image - (mirror @ image) * mirror)
            rest -= np.outer(mirror, step) + np.outer(step, mirror)
            a[k + 1, k] = -length
        mirrors.append(mirror)
    return np.diag(a).copy(), np.diag(a, -1).copy(), mirrors


def count_below(diagonal: np.ndarray, off: np.ndarray, points: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie below each point: the sign changes of the Sturm sequence."""
    tiny = np.finfo(float).tiny
    pivot = diagonal[0] - points
    below = (pivot < 0).astype(int)
    for a, b in zip(diagonal[1:], off):
        pivot = a - points - b * b / np.where(pivot == 0, tiny, pivot)
        below += pivot < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues, falling, by bisection of the interval that holds all."""
    reach = np.abs(np.concatenate([off, [0]])) + np.abs(np.concatenate([[0], off]))
    low, high = np.full(k, (diagonal - reach).min()), np.full(k, (diagonal + reach).max())
    wanted = len(diagonal) - 1 - np.arange(k)
    for _ in range(80):
        middle = (low + high) / 2
        above = count_below(diagonal, off, middle) <= wanted
        low, high = np.where(above, middle, low), np.where(above, high, middle)
    return (low + high) / 2


def solve_shifted(diagonal: np.ndarray, off: np.ndarray, shift: float, right: np.ndarray, smallest: float) -> np.ndarray:
    """Solve ``(T - shift) x = right`` by elimination with row exchanges; a pivot of 0 becomes ``smallest``."""
    n, right = len(diagonal), right.copy()
    rows = np.zeros((n, 3))  # what is left of each row from its pivot on
    current = [diagonal[0] - shift, off[0] if n > 1 else 0.0, 0.0]
    for i in range(n - 1):
        below = [off[i], diagonal[i + 1] - shift, off[i + 1] if i + 2 < n else 0.0]
        if abs(below[0]) > abs(current[0]):
            current, below = below, current
            right[i], right[i + 1] = right[i + 1], right[i]
        current[0] = current[0] or smallest
        factor = below[0] / current[0]
        rows[i] = current
        right[i + 1] -= factor * right[i]
        current = [below[1] - factor * current[1], below[2] - factor * current[2], 0.0]
    rows[-1] = [current[0] or smallest, 0.0, 0.0]
    x = np.zeros(n + 2)
    for i in range(n - 1, -1, -1):
        x[i] = (right[i] - rows[i, 1] * x[i + 1] - rows[i, 2] * x[i + 2]) / rows[i, 0]
    return x[:n]


def leading_components(covariance: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a covariance matrix, falling, and their unit eigenvectors as columns.

    The entry of largest size in each vector is positive.
    """
    scale = np.abs(covariance).max() or 1.0
    diagonal, off, mirrors = tridiagonal(covariance / scale)
    values = leading_eigenvalues(diagonal, off, k)
    smallest = np.finfo(float).eps
    start = np.random.default_rng(0)
    found = np.zeros((len(diagonal), k))
    for j, value in enumerate(values):
        near = found[:, :j][:, np.abs(values[:j] - value) <= CLUSTER * abs(values[0])]
        vector = start.standard_normal(len(diagonal))
        for _ in range(5):
            vector = solve_shifted(diagonal, off, value, vector / np.linalg.norm(vector), smallest)
            for _ in range(2):  # the second pass takes out what rounding left in the first
                vector /= np.linalg.norm(vector)
                vector -= near @ (near.T @ vector)
        found[:, j] = vector / np.linalg.norm(vector)
    for place, mirror in reversed(list(enumerate(mirrors, 1))):
        found[place:] -= 2 * np.outer(mirror, mirror @ found[place:])
    found /= np.linalg.norm(found, axis=0)
    return values * scale, found * np.where(found[np.abs(found).argmax(0), np.arange(k)] < 0, -1, 1)


def grid_vectors(batch: pa.RecordBatch, dimensions: int, steps: int, origin: int) -> tuple[pa.Array, np.ndarray]:
    """Ids and whole-numbered vectors of the usable rows with this many dimensions."""
    batch = batch.filter(pc.equal(pc.list_value_length(batch.column(1)), dimensions))
    values = batch.column(1).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, dimensions)
    with np.errstate(over="ignore", invalid="ignore"):
        scaled = np.floor(values * steps)
        usable = (np.abs(scaled) < 2.0 ** 52).all(axis=1)
    return batch.column(0).filter(pa.array(usable)), scaled[usable].astype(np.int64) + origin


def _added(rows: DataFrame, name: str) -> list:
    """The sum of each place of an array column over all rows."""
    places = rows.select(F.posexplode(name).alias("place", "part")).groupBy("place").agg(F.sum("part").alias("total"))
    return [row["total"] for row in places.orderBy("place").collect()]


def whiten(vectors: DataFrame, components: int = 8, steps: int = 1024, origin: int = 0) -> DataFrame:
    """Project every vector on the leading components of all, each scaled to unit variance.

    ``vectors`` needs ``vec_id`` and ``embedding`` (an array of numbers); other
    columns do not matter. Entries are first put on a grid, ``floor(steps *
    entry) + origin``: sums of whole numbers are exact, so the result does not
    depend on how the rows are spread over tasks.

    Returns one row per vector and component: ``vec_id``, ``component`` (from 1,
    by falling variance), ``n`` (vectors in all), ``deviation`` (squared length of
    ``n * vector - sum of all vectors``, exact), ``whitened``, ``explained`` (the
    component's share of the total variance) and ``identity_error`` (how far the
    covariance of ``whitened``, measured over all vectors, is from the identity).

    Vectors that are null, or hold a null, an infinite entry, NaN or one beyond
    2 ** 52 steps, take no part. Nor do those whose number of dimensions is not
    the commonest (of equally common ones the largest). Repeated rows count as
    often as they occur. There are at most as many components as dimensions; one
    without variance has ``whitened`` 0 and does not count in
    ``identity_error``. No usable vector gives no rows.
    """
    spark = vectors.sparkSession
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    result = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for dimensions in pc.unique(pc.list_value_length(batch.column(1))).drop_null().to_pylist():
                if dimensions:
                    _, x = grid_vectors(batch, dimensions, steps, origin)
                    totals[dimensions] = totals.get(dimensions, 0) + np.append(x.sum(axis=0), len(x))
        yield pa.RecordBatch.from_pydict({"dimensions": list(totals), "sums": list(totals.values())},
                                         pa.schema([("dimensions", pa.int32()), ("sums", pa.list_(pa.int64()))]))

    parts = materialize(vectors.mapInArrow(sums, "dimensions int, sums array<long>"), "vector_sums")
    common = (parts.groupBy("dimensions").agg(F.sum(F.element_at("sums", -1)).alias("n")).where("n > 0")
              .orderBy(F.desc("n"), F.desc("dimensions")).first())
    if common is None:
        return spark.createDataFrame([], result)
    dimensions, n = common
    total = [int(s) for s in _added(parts.where(F.col("dimensions") == dimensions)
                                    .select(F.col("sums").cast("array<decimal(38,0)>").alias("sums")), "sums")[:-1]]
    # Vectors are taken from the whole numbers nearest to the mean; ``rest / n`` is what then remains of the mean.
    centre = np.array([(2 * s + n) // (2 * n) for s in total], np.int64)
    rest = np.array([s - n * int(c) for s, c in zip(total, centre)], np.int64)

    def products(of: Callable[[np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Sums and summed products, over all vectors, of what ``of`` makes of each centred vector."""
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = 0
            for batch in batches:
                y = of((grid_vectors(batch, dimensions, steps, origin)[1] - centre).astype(float))
                sums = sums + np.append(y.sum(axis=0), (y.T @ y)[np.triu_indices(y.shape[1])])
            if np.ndim(sums):
                yield pa.RecordBatch.from_pydict({"sums": [sums]}, pa.schema([("sums", pa.list_(pa.float64()))]))

        found = np.array(_added(vectors.mapInArrow(add, "sums array<double>"), "sums"))
        width = int(round((np.sqrt(9 + 8 * len(found)) - 3) / 2))
        whole = np.zeros((width, width))
        whole[np.triu_indices(width)] = found[width:]
        return found[:width], whole + np.triu(whole, 1).T

    _, squares = products(lambda y: y)
    covariance = (squares - np.outer(rest, rest / n)) / n
    variances, axes = leading_components(covariance, min(components, dimensions))
    trace = float(np.trace(covariance))
    live = variances > NO_VARIANCE * trace
    projection = np.where(live, axes / np.sqrt(np.where(live, variances, 1)), 0)
    mean = rest / n
    shift, spread = products(lambda y: (y - mean) @ projection)
    error = np.abs((spread / n - np.outer(shift / n, shift / n) - np.eye(len(variances)))[live][:, live]).max(initial=0.0)
    explained = np.where(live, variances / (trace or 1), 0)
    k = len(variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, x = grid_vectors(batch, dimensions, steps, origin)
            y = x - centre
            size = float(np.abs(y).max(initial=0)) + 1
            if (n * size) ** 2 * dimensions < 2.0 ** 62:
                far = n * y - rest
                deviation = pa.array((far * far).sum(axis=1)).cast(pa.decimal128(38, 0))
            else:
                far = n * y.astype(object) - rest
                deviation = pa.array([Decimal(int(d)) for d in (far * far).sum(axis=1)], pa.decimal128(38, 0))
            rows = np.repeat(np.arange(len(ids)), k)
            yield pa.RecordBatch.from_arrays([
                ids.take(rows), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(ids))), pa.array(np.full(len(rows), n)), deviation.take(rows),
                pa.array(((y - mean) @ projection).ravel()), pa.array(np.tile(explained, len(ids))), pa.array(np.full(len(rows), error)),
            ], ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(project, result)
