"""Compact exchange of window hashes, so that equal ones meet in one place.

Corpora hold far more windows than documents, and a shuffled row per window
would cost several times the text. Here every task packs the hashes it finds
into one byte string per *fragment* of the hash range. Spark shuffles those
strings by fragment, and each fragment, whose size is fixed by the number of
fragments, is sorted on its own. What a fragment finds out goes back the same
way, packed by ranges of documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.words import mix

#: Text bytes whose windows make up one fragment.
FRAGMENT_BYTES = 12 << 20

SCHEMA = "fragment int, docs binary, counts binary, hashes binary"

ARROW = pa.schema([("fragment", pa.int32()), ("docs", pa.binary()), ("counts", pa.binary()), ("hashes", pa.binary())])


def fragments_for(docs: DataFrame, column: str = "text") -> int:
    """How many fragments keep each at a fixed size for this corpus."""
    total = docs.agg(F.sum(F.octet_length(column))).first()[0] or 0
    return int(total // FRAGMENT_BYTES) + 1


def squeeze(values: np.ndarray) -> bytes:
    """Whole numbers as compressed steps from one to the next."""
    return zstandard.ZstdCompressor(1).compress(np.diff(values.astype(np.int64), prepend=0).tobytes())


def unsqueeze(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.int64))


def fragment_of(hashes: np.ndarray, fragments: int) -> np.ndarray:
    """The fragment of each hash, by its top bits."""
    return ((hashes >> np.uint64(32)) * np.uint64(fragments) >> np.uint64(32)).astype(np.uint16 if fragments <= 1 << 16 else np.uint32)


def range_of(ids: np.ndarray, fragments: int) -> np.ndarray:
    """The group of documents that each document belongs to."""
    return fragment_of(mix(ids.astype(np.int64).view(np.uint64)), fragments)


def pack(ids: np.ndarray, places: np.ndarray, hashes: np.ndarray, part: np.ndarray, width: int) -> pa.RecordBatch:
    """One row per value of ``part``, with the hashes that go there.

    ``hashes[places[i]:places[i + 1]]`` belong to document ``ids[i]``; each has
    its entry in ``part`` and keeps its lowest ``width`` bytes.
    """
    order = np.argsort(part, kind="stable")
    part, doc = part[order], np.repeat(np.arange(len(ids)), np.diff(places))[order]
    low = hashes[order].view(np.uint8).reshape(-1, 8)[:, :width].tobytes()
    run = np.ones(len(doc), bool)
    run[1:] = (doc[1:] != doc[:-1]) | (part[1:] != part[:-1])
    run = np.flatnonzero(run)
    owners, sizes = ids[doc[run]], np.diff(run, append=len(doc))
    present = np.unique(part)
    first, last = np.searchsorted(part, present), np.searchsorted(part, present, "right")
    first_run, last_run = np.searchsorted(run, first), np.searchsorted(run, last)
    return pa.RecordBatch.from_arrays([
        pa.array(present, pa.int32()),
        pa.array([squeeze(owners[a:b]) for a, b in zip(first_run, last_run)], pa.binary()),
        pa.array([squeeze(sizes[a:b]) for a, b in zip(first_run, last_run)], pa.binary()),
        pa.array([low[a * width:b * width] for a, b in zip(first, last)], pa.binary()),
    ], schema=ARROW)


def unpack(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The document and the low bytes of every hash in these rows."""
    docs, counts, hashes = (table.column(name).to_pylist() for name in ("docs", "counts", "hashes"))
    ids = np.concatenate([np.zeros(0, np.int64), *[np.repeat(unsqueeze(d), unsqueeze(c)) for d, c in zip(docs, counts)]])
    wide = np.zeros((len(ids), 8), np.uint8)
    wide[:, :width] = np.frombuffer(b"".join(hashes), np.uint8).reshape(-1, width)
    return ids, wide.view("<u8").ravel()


def groups(sorted_values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins, and the length of the whole at the end."""
    if not len(sorted_values):
        return np.zeros(1, np.int64)
    return np.concatenate([[0], np.flatnonzero(sorted_values[1:] != sorted_values[:-1]) + 1, [len(sorted_values)]])
