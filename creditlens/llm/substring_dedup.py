"""Removal of long word passages that an earlier document already holds.

Every window of a fixed number of words gets a Rabin-Karp hash, rolled over the
text. Spark brings equal hashes together, keeps the smallest document of each,
and tells every other document which of its windows are repeats. Overlapping
repeated windows merge into maximal intervals, which are cut out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm import postings
from creditlens.llm.words import Words, mix, slices, words_of

#: Bytes kept of a window's hash, besides what its fragment tells.
HASH_BYTES = 7

#: Odd base of the rolling hash and its inverse, modulo 2 ** 64.
BASE = 0xC2B2AE3D27D4EB4F
INVERSE = pow(BASE, -1, 1 << 64)

RESULT = "doc_id long, n_words long, n_removed long, removed array<struct<start:long,end:long>>, kept_text string"


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


def rolling_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every window of ``width`` words inside one text, and where each text's begin.

    A window's hash is the difference of two prefix sums, shifted back to a
    common power of the base, so its cost does not depend on the width.
    """
    n = len(words.hashes)
    prefix = np.zeros(n + 1, np.uint64)
    np.cumsum(words.hashes * _powers(BASE, n), out=prefix[1:])
    counts = np.maximum(np.diff(words.bounds) - width + 1, 0)
    places = np.concatenate([[0], np.cumsum(counts)])
    first = np.repeat(words.bounds[:-1] - places[:-1], counts) + np.arange(places[-1])
    return mix((prefix[first + width] - prefix[first]) * _powers(INVERSE, n)[first]), places


def covered(repeated: np.ndarray, width: int) -> np.ndarray:
    """Maximal word intervals (start, end) under windows that begin at the ascending places ``repeated``."""
    if not len(repeated):
        return np.zeros((0, 2), np.int64)
    breaks = np.flatnonzero(np.diff(repeated) > width)
    starts = repeated[np.concatenate([[0], breaks + 1])]
    return np.stack([starts, repeated[np.concatenate([breaks, [len(repeated) - 1]])] + width], axis=1)


def first_holders(ids: np.ndarray, places: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which windows are the only ones to keep of their hash, in the smallest document, and which lie in a larger document.

    ``hashes[places[i]:places[i + 1]]`` belong to document ``ids[i]``.
    """
    owners = np.repeat(ids, np.diff(places))
    order = np.lexsort((owners, hashes))
    runs = postings.groups(hashes[order])
    first, smallest = np.zeros(len(hashes), bool), np.empty(len(hashes), np.int64)
    first[order[runs[:-1]]] = True
    smallest[order] = np.repeat(owners[order[runs[:-1]]], np.diff(runs))
    return first, owners > smallest


def repeated_windows(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id, windows``: hashes of a document's windows that begin in a smaller document too.

    Each slice of texts settles its own repeats and enters a hash only once into
    the exchange, so a passage of very many documents does not fill one group.
    """
    fragments = postings.fragments_for(docs)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text"):
                hashes, places = rolling_hashes(words_of(piece.column(1)), width)
                ids = piece.column(0).to_numpy()
                first, later = first_holders(ids, places, hashes)
                held = lambda chosen: np.concatenate([[0], np.cumsum(chosen)])[places]
                yield postings.pack(ids, held(first), hashes[first], postings.fragment_of(hashes[first], fragments), HASH_BYTES)
                # Settled repeats go straight on to their documents, under negative numbers.
                rows = postings.pack(ids, held(later), hashes[later], postings.range_of(np.repeat(ids, np.diff(held(later))), fragments), HASH_BYTES)
                yield rows.set_column(0, "fragment", pa.array(-1 - rows.column(0).to_numpy(), pa.int32()))

    def meet(table: pa.Table) -> pa.Table:
        if table.column("fragment")[0].as_py() < 0:
            return table
        ids, values = postings.unpack(table, HASH_BYTES)
        order = np.argsort(values, kind="stable")
        values, ids = values[order], ids[order]
        runs = postings.groups(values)
        first = np.minimum.reduceat(ids, runs[:-1]) if len(ids) else ids
        later = ids > np.repeat(first, np.diff(runs))
        values, ids = values[later], ids[later]
        order = np.argsort(ids, kind="stable")
        starts = postings.groups(ids[order])
        return pa.Table.from_batches([postings.pack(ids[order][starts[:-1]], starts, values[order], postings.range_of(ids[order], fragments), HASH_BYTES)])

    def gather(table: pa.Table) -> pa.Table:
        ids, values = postings.unpack(table, HASH_BYTES)
        order = np.argsort(ids, kind="stable")
        starts = postings.groups(ids[order])
        low = values[order].view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes()
        return pa.table({"doc_id": pa.array(ids[order][starts[:-1]], pa.int64()),
                         "windows": pa.array([low[a * HASH_BYTES:b * HASH_BYTES] for a, b in zip(starts[:-1], starts[1:])], pa.binary())})

    return (docs.mapInArrow(deal, postings.SCHEMA).groupBy("fragment").applyInArrow(meet, postings.SCHEMA)
            .groupBy(F.when(F.col("fragment") < 0, -1 - F.col("fragment")).otherwise(F.col("fragment"))).applyInArrow(gather, "doc_id long, windows binary"))


def remove_repeats(docs: DataFrame, width: int = 50) -> DataFrame:
    """Cut from every document the passages of ``width`` words or more that a smaller ``doc_id`` holds.

    ``docs`` needs ``doc_id`` and ``text``; other columns do not matter. Words
    are runs of anything but ASCII white space, compared unchanged. A word goes
    if any window over it also begins in a document with a smaller ``doc_id``;
    windows are judged on the texts as given, not on what is left.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``,
    ``removed`` (maximal word intervals, end exclusive) and ``kept_text`` (the
    other words, joined by one space). A null, blank or short text loses
    nothing, nor does a row without ``doc_id``. Repeated rows of one ``doc_id``
    are treated alike and do not remove each other.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    repeats = repeated_windows(docs.where("doc_id is not null"), width)

    out = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
                     ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("kept_text", pa.string())])
    mask = np.uint64((1 << (8 * HASH_BYTES)) - 1)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text"):
                words = words_of(piece.column(1))
                hashes, places = rolling_hashes(words, width)
                data, kept, gone, spans = words.data.tobytes(), [], [], []
                for i, windows in enumerate(piece.column(2).to_pylist()):
                    found = np.zeros((0, 2), np.int64)
                    if windows:
                        wide = np.zeros((len(windows) // HASH_BYTES, 8), np.uint8)
                        wide[:, :HASH_BYTES] = np.frombuffer(windows, np.uint8).reshape(-1, HASH_BYTES)
                        own = hashes[places[i]:places[i + 1]] & mask
                        found = covered(np.flatnonzero(np.isin(own, wide.view("<u8").ravel())), width)
                    low, high = words.bounds[i], words.bounds[i + 1]
                    edges = [0, *found.ravel().tolist(), int(high - low)]
                    parts = [data[words.starts[low + a]:words.ends[low + b - 1]] for a, b in zip(edges[::2], edges[1::2]) if b > a]
                    kept.append(b" ".join(b" ".join(part.split()) for part in parts).decode())
                    gone.append(int((found[:, 1] - found[:, 0]).sum()))
                    spans.append([{"start": a, "end": b} for a, b in found.tolist()])
                yield pa.RecordBatch.from_arrays([piece.column(0), pa.array(np.diff(words.bounds)), pa.array(gone, pa.int64()),
                                                  pa.array(spans, out.field("removed").type), pa.array(kept, pa.string())], schema=out)

    return docs.join(repeats, "doc_id", "left").select("doc_id", "text", "windows").mapInArrow(cut, RESULT)

