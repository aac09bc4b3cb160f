"""Words of whole Arrow batches as arrays: places and 64-bit hashes, no per-word Python.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. UTF-8 never uses those bytes inside another
character, so whole batches are cut at the byte level.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Odd multipliers that spread bits over 64-bit products.
MIX_A = np.uint64(0x9E3779B97F4A7C15)
MIX_B = np.uint64(0xD6E8FEB86659FD93)

_TAIL = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [(1 << 64) - 1], dtype=np.uint64)


@dataclass
class Words:
    """All words of a batch in order.

    ``bounds[i]:bounds[i + 1]`` are the words of text ``i``; ``starts`` and
    ``ends`` are byte places in ``data``, and text ``i`` begins at byte
    ``offsets[i]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each value's bits over all 64."""
    x = (x ^ (x >> np.uint64(32))) * MIX_B
    return x ^ (x >> np.uint64(29))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes, end to end, and where each begins; a null text is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, places, chars = texts.buffers()
    offsets = np.frombuffer(places, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(chars, np.uint8) if chars is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 3 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``max_bytes`` together.

    Bounds the working memory of array code; a single longer text stays whole.
    """
    if not batch.num_rows:
        return
    _, offsets = utf8(batch.column(batch.schema.get_field_index(column)))
    first = 0
    while first < batch.num_rows:
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), batch.num_rows)
        yield batch.slice(first, last - first)
        first = last


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))  # the 8 bytes from each place on
    left = ends - starts
    hashes = mix(eight[starts] & _TAIL[np.minimum(left, 8)] ^ left.astype(np.uint64) * MIX_A)
    live, at = np.flatnonzero(left > 8), 8
    while len(live):
        rest = left[live] - at
        hashes[live] = mix(hashes[live] * MIX_A ^ eight[starts[live] + at] & _TAIL[np.minimum(rest, 8)])
        live, at = live[rest > 8], at + 8
    return hashes


def words_of(texts: pa.Array, lower: bool = False) -> Words:
    """Find and hash every word; ``lower`` first turns A-Z (only those) to lower case."""
    data, offsets = utf8(texts)
    if lower:
        data = data + ((data - np.uint8(65)) < 26) * np.uint8(32)
    inside = (data != 32) & ((data - np.uint8(9)) >= 5)
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    opens, closes = inside.copy(), inside.copy()
    if len(data):
        opens[1:] &= ~inside[:-1] | edge[1:-1]
        closes[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(data, offsets, starts, ends, _word_hashes(data, starts, ends), np.searchsorted(starts, offsets))


def window_hashes(hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words inside one text.

    Returns the hashes and, per text, where its own begin (one more entry at
    the end). Texts with fewer words have none.
    """
    n = max(len(hashes) - width + 1, 0)
    rolled = hashes[:n]
    for step in range(1, width):
        rolled = mix(rolled * MIX_A ^ hashes[step:step + n])
    counts = np.maximum(np.diff(bounds) - width + 1, 0)
    places = np.concatenate([[0], np.cumsum(counts)])
    inside = np.repeat(bounds[:-1] - places[:-1], counts) + np.arange(places[-1])
    return rolled[inside], places
