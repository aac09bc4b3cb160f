"""Document fingerprints from prefix polynomial hashes.

The prefix hashes of a text give the hash of any span in one step. From them
come the hash of the whole, a sketch of all its short spans, the same for a text
put together from pieces of others, and the longest common extension of two
texts by binary search.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.words import mix

#: Modulus (a Mersenne prime) and base of the polynomial.
PRIME, BASE = (1 << 31) - 1, 1_000_003_351 % ((1 << 31) - 1)

#: Code points in a sketched span and spans kept of each text.
SPAN, KEPT = 16, 64

#: Text bytes that one bucket of neighbouring documents holds, and most buckets there may be.
BUCKET_BYTES, MOST_BUCKETS = 2 << 20, 10_000


def reduced(x: np.ndarray) -> np.ndarray:
    """``x`` modulo the prime, for ``x`` below 2 ** 63."""
    x = (x & np.uint64(PRIME)) + (x >> np.uint64(31))
    x = (x & np.uint64(PRIME)) + (x >> np.uint64(31))
    return np.where(x == PRIME, np.uint64(0), x)


def _power_table(base: int) -> Callable[[int], np.ndarray]:
    table = np.ones(1, np.uint64)

    def powers(n: int) -> np.ndarray:
        nonlocal table
        while len(table) < n:
            table = np.concatenate([table, reduced(table * np.uint64(pow(base, len(table), PRIME)))])
        return table[:n]

    return powers


powers, inverse_powers = _power_table(BASE), _power_table(pow(BASE, -1, PRIME))


@dataclass
class PrefixHashes:
    """``prefix[i]`` is the hash of the first ``i`` code points; ``spans`` are scrambled hashes of all short spans."""

    prefix: np.ndarray
    spans: np.ndarray

    @classmethod
    def of(cls, text: str) -> PrefixHashes:
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
        prefix = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(reduced(codes * powers(len(codes))), out=prefix[1:])
        return cls.from_prefix(reduced(prefix))

    @classmethod
    def from_prefix(cls, prefix: np.ndarray) -> PrefixHashes:
        return cls(prefix, cls._spans(prefix, 0, len(prefix) - 1))

    @staticmethod
    def _spans(prefix: np.ndarray, first: int, end: int) -> np.ndarray:
        """Of the spans within these places; a shorter stretch counts as one span."""
        width = min(SPAN, end - first)
        if width <= 0:
            return np.zeros(0, np.uint32)
        starts = slice(first, end - width + 1)
        hashes = reduced(reduced(prefix[first + width:end + 1] + np.uint64(PRIME) - prefix[starts]) * inverse_powers(end)[starts])
        return (mix(hashes + np.uint64(width << 32)) >> np.uint64(32)).astype(np.uint32)

    def __len__(self) -> int:
        return len(self.prefix) - 1

    def span(self, start: int, end: int) -> int:
        """Hash of ``text[start:end]``, the same wherever that text stands."""
        step = (int(self.prefix[end]) - int(self.prefix[start])) % PRIME
        return step * pow(BASE, -start, PRIME) % PRIME

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """How far both texts agree from these places on."""
        low, high = 0, min(len(self) - start, len(other) - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.span(start, start + middle) == other.span(other_start, other_start + middle):
                low = middle
            else:
                high = middle - 1
        return low

    def joined(self, keep: int, other: PrefixHashes, head: int) -> PrefixHashes:
        """Hashes of the first ``keep`` code points of this text followed by the first ``head`` of another."""
        tail = reduced(other.prefix[1:head + 1] * powers(keep + 1)[keep])
        prefix = np.concatenate([self.prefix[:keep + 1], reduced(tail + self.prefix[keep])])
        if keep < SPAN or head < SPAN:
            return self.from_prefix(prefix)
        seam = self._spans(prefix, keep - SPAN + 1, keep + SPAN - 1)
        return PrefixHashes(prefix, np.concatenate([self.spans[:keep - SPAN + 1], seam, other.spans[:head - SPAN + 1]]))

    def sketch(self) -> np.ndarray:
        """The smallest distinct span hashes, ascending."""
        near = self.spans
        if len(near) > 16 * KEPT:
            near = np.unique(np.partition(near, 4 * KEPT)[:4 * KEPT])
            if len(near) >= KEPT:
                return near[:KEPT]
        return np.unique(self.spans)[:KEPT]


def fingerprint(hashes: PrefixHashes, sketch: np.ndarray) -> str:
    """Length, hash of the whole and sketch, in hexadecimal."""
    return f"{len(hashes):x}-{int(hashes.prefix[-1]):08x}-{sketch.astype('>u4').tobytes().hex()}"


def likeness(one: str, other: str) -> float:
    """Estimated share of two texts that they have in common, from their fingerprints: 0 to 1."""
    if one == other:
        return 1.0
    a, b = ({part[i:i + 8] for i in range(0, len(part), 8)} for part in (one.rsplit("-", 1)[1], other.rsplit("-", 1)[1]))
    both = sorted(a | b)[:max(min(KEPT, max(len(a), len(b))), 1)]
    same = sum(x in a and x in b for x in both) / max(len(both), 1)
    return 2 * same / (1 + same)


def compare_neighbours(docs: DataFrame) -> DataFrame:
    """Fingerprint every document, and the text that a splice with its neighbour makes.

    ``docs`` needs ``doc_id`` and ``text``; other columns do not matter. The
    neighbour is the next document by ``doc_id``, after the last the first. In
    the edited text, the last quarter of the code points (rounded down) gives way
    to as many from the start of the neighbour, or all that it has.

    Returns one row per input row: ``doc_id``, ``n_chars``, ``edited_text``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``
    (likeness to the edited text and to the neighbour), and ``common_prefix``
    (code points before the edit shows). A null text is empty; two empty texts
    are alike. Repeated rows are neighbours of each other. Rows without
    ``doc_id`` come first.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    key = F.coalesce("doc_id", F.lit(-(1 << 63)))
    total, lowest = docs.agg(F.sum(F.octet_length("text")), F.min(key)).first()
    buckets = min((total or 0) // BUCKET_BYTES + 1, MOST_BUCKETS)
    cuts = docs.agg(F.percentile_approx(key, [i / buckets for i in range(1, buckets)] or [0.5], 100 * buckets)).first()[0] if buckets > 1 else []
    cuts = sorted({c for c in cuts or [] if c > (lowest or 0)})

    starts = np.array(cuts, np.int64)

    @F.pandas_udf("int")
    def bucket_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(starts, keys.to_numpy(), "right").astype(np.int32))

    # Every bucket also gets a guest: the first document of the next one, and the last bucket the first of all.
    seat = lambda bucket, guest: F.struct(bucket.alias("bucket"), F.lit(guest).alias("guest"))
    own, before = F.col("own"), F.col("before")
    seats = F.array(seat(own, False), F.when(own > before, seat(before, True)),
                    F.when(F.col("key") == F.lit(lowest), seat(F.lit(len(cuts)), True)))
    keyed = docs.withColumn("key", key).withColumns({"own": bucket_of("key"), "before": bucket_of(F.greatest(F.col("key"), F.lit(-(1 << 63) + 1)) - 1)})
    seated = (keyed.select("doc_id", "key", "text", F.explode(F.array_compact(seats)).alias("seat"))
              .select("seat.*", "key", "doc_id", "text").repartition("bucket").sortWithinPartitions("bucket", "guest", "key", "text"))

    names = ["doc_id", "n_chars", "edited_text", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "common_prefix"]
    schema = pa.schema(list(zip(names, [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64(), pa.int64()])))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            rows: dict[str, list] = {name: [] for name in names}
            size = 0
            for i in range(batch.num_rows):
                bucket, guest, _, doc_id, text = (column[i].as_py() for column in batch.columns)
                if guest and last and last[1]:
                    continue
                hashes = PrefixHashes.of(text)
                mark = fingerprint(hashes, hashes.sketch())
                if last and last[0] == bucket and not last[1]:
                    _, _, before_id, before, before_hashes, before_mark = last
                    head = min(len(before) // 4, len(text))
                    keep = len(before) - len(before) // 4
                    edited = before_hashes.joined(keep, hashes, head)
                    edited_mark = fingerprint(edited, edited.sketch())
                    for name, value in zip(names, (before_id, len(before), before[:keep] + text[:head], before_mark, edited_mark,
                                                   likeness(before_mark, edited_mark), likeness(before_mark, mark), before_hashes.common_extension(0, edited, 0))):
                        rows[name].append(value)
                    size += len(before)
                last = (bucket, guest, doc_id, text, hashes, mark)
                if size > 4 << 20:
                    yield pa.RecordBatch.from_pydict(rows, schema)
                    rows, size = {name: [] for name in names}, 0
            yield pa.RecordBatch.from_pydict(rows, schema)

    return seated.mapInArrow(compare, "doc_id long, n_chars long, edited_text string, fingerprint string, edited_fingerprint string,"
                                      " near_edited double, near_next double, common_prefix long")
