"""Packing of tokenized documents into training sequences of fixed length.

Documents are cut into full sequences and a remainder. The remainders are
packed shortest pack first over the histogram of their lengths: the histogram
has one entry per length, whatever the number of documents, so the packing
patterns are found in moments. Each piece then finds its place by its rank
among the pieces of its length.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.ranks import running_total
from creditlens.llm.words import slices
from creditlens.session import materialize

#: How the byte-level vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space that ``SPLIT`` keeps in one part, where that is too long for its backtracking: all of a run but what the next word may take.
LONG_SPACE = re.compile(r"(?<![^\S\x1c-\x1f])[^\S\x1c-\x1f]{100000,}(?=[^\S\x1c-\x1f]|\Z)")

#: The id after each document.
END = 0

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids array<int>"


@lru_cache(maxsize=2)
def vocabulary(path: str) -> tuple[tiktoken.Encoding, tiktoken.Encoding]:
    """The byte-level vocabulary of a rank file: for texts, and for strings to merge without splitting them first.

    Special tokens in a text are ordinary text.
    """
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    name = os.path.basename(path)
    return tuple(tiktoken.Encoding(name, pat_str=split, mergeable_ranks=ranks, special_tokens={}) for split in (SPLIT, r"[\s\S]+"))


def token_ids(text: str, path: str) -> list[int]:
    """The ids of a whole text, however long its runs of white space are."""
    words, whole = vocabulary(path)
    ids, done = [], 0
    for space in LONG_SPACE.finditer(text):
        ids += words.encode_ordinary(text[done:space.start()]) + whole.encode_ordinary(space[0])
        done = space.end()
    return ids + words.encode_ordinary(text[done:])


def shortest_pack_first(histogram: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Packing patterns and how often each is used, for ``histogram[length]`` pieces.

    Takes the lengths longest first and always adds to the pack that is
    shortest so far. Where none has room, new packs take as many of that length as fit.
    """
    packs: list[tuple[int, int, int, tuple[int, ...]]] = []  # total, order of making, how many, lengths
    made = 0

    def add(many: int, lengths: tuple[int, ...]) -> None:
        nonlocal made
        made += 1
        if many and lengths:
            heapq.heappush(packs, (sum(lengths), made, many, lengths))

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left and packs and packs[0][0] + length <= capacity:
            _, _, many, lengths = heapq.heappop(packs)
            used = min(many, left)
            add(many - used, lengths)
            add(used, (*lengths, length))
            left -= used
        fits = capacity // length
        add(left // fits, (length,) * fits)
        add(1, (length,) * (left % fits))
    return [(list(lengths), many) for _, _, many, lengths in sorted(packs)]


def places(patterns: list[tuple[list[int], int]]) -> list[tuple[int, int, int, int, int]]:
    """For each length, which ranks go where: length, first rank, end rank, sequence of the first, offset."""
    rows, used, sequence = [], {}, 0
    for lengths, many in patterns:
        offset = 0
        for length in lengths:
            first = used.get(length, 0)
            rows.append((length, first, first + many, sequence, offset))
            used[length], offset = first + many, offset + length
        sequence += many
    return rows


def cut_documents(docs: DataFrame, capacity: int, vocabulary_file: str, with_ids: bool) -> DataFrame:
    """Tokenize every document once and cut it into full sequences and a remainder."""
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
                        ("doc_tokens", pa.int64()), ("ids", pa.list_(pa.int32()))])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows: dict[str, list] = {name: [] for name in schema.names}
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    ids = np.array([*token_ids(text or "", vocabulary_file), END], "<u4")
                    for start in range(0, len(ids), capacity):
                        piece = ids[start:start + capacity]
                        for name, value in zip(schema.names, (doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids),
                                                              piece if with_ids else None)):
                            rows[name].append(value)
                yield pa.RecordBatch.from_pydict(rows, schema)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(cut, PIECES)


def pack_documents(docs: DataFrame, capacity: int = 1024, vocabulary_file: str | None = None, with_ids: bool = False) -> DataFrame:
    """Place every token of every document in one sequence of at most ``capacity`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns do not matter. A
    document's tokens are those of its whole text, then the id 0. ``vocabulary_file``
    is a byte-level rank file, by default ``byte_bpe_50k.tiktoken`` in the folder
    that ``TOKENIZER_DIR`` names, and must be readable on every machine.

    Returns one row per piece: ``doc_id``, ``start`` (tokens of its document
    before it), ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit
    numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` (place there, from 0
    and without gaps); with ``with_ids`` also ``ids``. A null or empty text is
    one piece with the id 0 alone. Repeated rows and rows without ``doc_id`` are
    packed like any others. An empty table gives no rows.
    """
    spark = docs.sparkSession
    vocabulary_file = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = cut_documents(docs, capacity, vocabulary_file, with_ids)
    pieces = materialize(pieces if with_ids else pieces.drop("ids"), "pieces")
    histogram = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    where = spark.createDataFrame(places(shortest_pack_first(histogram, capacity)),
                                  "length long, first_rank long, end_rank long, first_sequence long, offset long")
    ranked = running_total(pieces, ["length"], F.lit(1), ["doc_id", "start"], "rank")
    # The places are bounded by the capacity, not by the corpus.
    placed = ranked.join(F.broadcast(where), "length").where("rank >= first_rank and rank < end_rank")
    return placed.select(*[c for c in pieces.columns if c != "ids"], F.expr("first_sequence + rank - first_rank").alias("sequence_id"), "offset",
                         *["ids"] * with_ids)
