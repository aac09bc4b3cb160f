"""Byte-pair encoding through a table of distinct words, and decoding.

A corpus holds far fewer distinct words than words. Tasks split their texts and
note, per slice of text, the distinct words and the place of each word in that
list. Spark brings equal words of all slices together, so that each is encoded
once, and joins the ids back to the slices by place.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from creditlens.llm.words import slices, utf8

#: Text bytes that share one list of distinct words.
SLICE_BYTES = 16 << 20

#: Words encoded, and ids put in place, at a time.
BLOCK = 1 << 18

#: White space beyond ASCII, and characters that some tables count as such. A text is not cut after these.
WIDE_SPACES = [chr(c) for c in (*range(0x1C, 0x20), 0x85, 0xA0, 0x1680, 0x180E, *range(0x2000, 0x200C), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]

#: Kinds of bytes: letters, digits, the apostrophe, other signs, the space, other white space, and all that is not ASCII text.
LETTER, DIGIT, APOSTROPHE, SIGN, SPACE, BREAK, OTHER = range(7)
KINDS = np.array([LETTER if chr(b).isalpha() else DIGIT if chr(b).isdigit() else APOSTROPHE if chr(b) == "'" else SPACE if chr(b) == " "
                  else BREAK if 9 <= b <= 13 else SIGN if 33 <= b <= 126 else OTHER for b in range(128)] + [OTHER] * 128, np.uint8)

#: Pairs of kinds between which a text can be cut.
CUTS = np.zeros((7, 7), bool)
CUTS[:SPACE, SPACE:OTHER] = CUTS[OTHER, SPACE:OTHER] = True
CUTS[LETTER, [DIGIT, APOSTROPHE, SIGN]] = CUTS[DIGIT, [LETTER, APOSTROPHE, SIGN]] = CUTS[SIGN, [LETTER, DIGIT]] = True


def vocabulary_path(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@lru_cache(maxsize=2)
def tokenizer(path: str, special_tokens: bool) -> Tokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks already use every core
    found = Tokenizer.from_file(path)
    found.encode_special_tokens = not special_tokens
    found.no_truncation()
    found.no_padding()
    return found


@lru_cache(maxsize=2)
def pieces(path: str) -> pa.Array:
    """The bytes of every id of a byte-level vocabulary; the last entry, for ids it does not have, is empty.

    The file writes a byte as the character of that number where it is
    printable, and as one of the characters from 256 on, in turn, where not.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}
    known = {i: bytes(byte[c] for c in piece) for piece, i in content["model"]["vocab"].items()}
    known |= {token["id"]: token["content"].encode() for token in content["added_tokens"]}
    return pa.array([known.get(i, b"") for i in range(max(known) + 2)], pa.large_binary())


def packed(numbers: np.ndarray) -> bytes:
    """Small whole numbers, byte by byte of all of them, compressed."""
    return zstandard.ZstdCompressor(3).compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes())


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(4, -1).T.copy().view("<i4").ravel()


def word_bounds(data: np.ndarray, offsets: np.ndarray, special_tokens: bool = False) -> np.ndarray:
    """Where the words of UTF-8 texts begin, and the end of the last.

    A word takes the space before it along. The vocabulary never merges across
    these bounds, so words encode alone as they do in their text. Special tokens
    hold letters and signs; with them, only white space parts words.
    """
    kinds = KINDS[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = CUTS.ravel()[kinds[:-1] * np.uint8(7) + kinds[1:]]
    if special_tokens:
        cut[1:-1] &= (kinds[1:] == SPACE) | (kinds[1:] == BREAK)
    at = np.flatnonzero(cut[1:-1] & (kinds[:-1] == OTHER)) + 1
    before = np.concatenate([np.zeros(3, np.uint8), data])
    last, two, three = (before[at + back].astype(np.uint32) for back in (2, 1, 0))
    for size, tail in ((1, last), (2, two << 8 | last), (3, three << 16 | two << 8 | last)):
        cut[at[np.isin(tail, [int.from_bytes(c.encode()) for c in WIDE_SPACES if len(c.encode()) == size])]] = False
    # A single line break or tab stands alone; of several, the last may not go with the others.
    cut[1:-1] |= cut[:-2] & (kinds[:-1] == BREAK) & (kinds[1:] < SPACE)
    cut[offsets] = True
    return np.flatnonzero(cut)


def split_words(batches: Iterator[pa.RecordBatch], special_tokens: bool) -> Iterator[pa.RecordBatch]:
    """One row per slice of text: its documents, their numbers of words, its distinct words and each word's place among them.

    The number of a slice follows from its text and where it was read.
    """
    made = TaskContext.get().partitionId() << 32
    for batch in batches:
        for part in slices(batch, "text", SLICE_BYTES):
            data, offsets = utf8(part.column(1))
            bounds = word_bounds(data, offsets, special_tokens)
            words = pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)).dictionary_encode()
            places = words.indices.to_numpy()
            # Words are listed as they first occur, so a first occurrence needs no place.
            new = np.diff(np.maximum.accumulate(places), prepend=np.int32(-1)) > 0
            yield pa.RecordBatch.from_arrays([
                pa.array([xxhash.xxh64_intdigest(data, made) >> 1]), pa.array([part.column(0)], pa.list_(pa.int64())),
                pa.array([np.diff(np.searchsorted(bounds, offsets))], pa.list_(pa.int64())),
                pa.array([packed(np.where(new, 0, places + 1))], pa.binary()),
                pa.array([words.dictionary], pa.list_(pa.string())),
            ], ["slice", "doc_ids", "sizes", "places", "words"])
            made += 1


def join_ids(texts: pa.Table, words: pa.Table) -> pa.Table:
    """The ids of every document of one slice, from those of its distinct words."""
    places = unpacked(texts["places"][0].as_py()) if texts.num_rows == 1 else np.zeros(0, np.int32)
    new = places == 0
    places = np.where(new, np.cumsum(new, dtype=np.int32), places) - 1
    empty = np.zeros(0, np.int32)
    found, sizes, ids = (np.concatenate([empty, *map(unpacked, words[name].to_pylist())]) for name in ("places", "sizes", "ids"))
    if texts.num_rows != 1 or len(found) != new.sum():
        raise RuntimeError("the documents changed while they were read: write them as a table first")
    size, start = np.zeros(len(found), np.int32), np.zeros(len(found), np.int64)
    size[found], start[found] = sizes, np.cumsum(sizes) - sizes
    parts, ends = [], [np.zeros(1, np.int64)]
    for first in range(0, len(places), BLOCK):
        block = places[first:first + BLOCK]
        after = np.cumsum(size[block], dtype=np.int64)
        parts.append(ids[np.repeat(start[block] - after + size[block], size[block]) + np.arange(after[-1])])
        ends.append(after + ends[-1][-1])
    documents = np.concatenate(ends)[np.concatenate([[0], np.cumsum(texts["sizes"][0].as_py())]).astype(np.int64)]
    lists = pa.ListArray.from_arrays(pa.array(documents, pa.int32()), pa.array(np.concatenate([empty, *parts])))
    return pa.table({"doc_id": texts["doc_ids"].combine_chunks().flatten(), "ids": lists})


def encode_documents(docs: DataFrame, vocabulary_file: str | None = None, special_tokens: bool = False) -> DataFrame:
    """Encode every whole text; returns ``doc_id`` and ``ids``, one row per input row.

    ``docs`` needs ``doc_id`` and ``text``; other columns do not matter.
    ``vocabulary_file`` is a byte-level vocabulary in the JSON format of
    ``tokenizers``, by default ``byte_bpe_50k.json`` in the folder that
    ``TOKENIZER_DIR`` names, and must be readable on every machine. With
    ``special_tokens`` the strings of special tokens in a text become their
    ids; else they are ordinary text, so that a text cannot bring any in.

    A null or empty text has no ids. Repeated rows and rows without ``doc_id``
    are encoded like any others. An empty table gives no rows.

    The texts are read twice and must be the same both times, as those of a
    written table are; if not, the job fails.
    """
    path = vocabulary_path(vocabulary_file)

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        waiting: list[pa.RecordBatch] = []
        for batch in filter(len, batches):
            waiting.append(batch)
            if sum(map(len, waiting)) >= BLOCK:
                yield pa.Table.from_batches(waiting)
                waiting = []
        if waiting:
            yield pa.Table.from_batches(waiting)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_words = tokenizer(path, special_tokens).encode_batch_fast
        for rows in gathered(batches):
            words = rows["word"].combine_chunks().dictionary_encode()
            encoded = [pa.array([word.ids for word in encode_words(words.dictionary.slice(first, 4096).to_pylist(), add_special_tokens=False)], pa.list_(pa.int32()))
                       for first in range(0, len(words.dictionary), 4096)]
            ids = pa.concat_arrays(encoded).take(words.indices)
            # What goes back to one slice goes in one row.
            order = rows.select(["found_in"]).append_column("row", pa.array(np.arange(len(rows)))).sort_by("found_in")["row"].to_numpy()
            slice_of, places = rows["found_in"].to_numpy()[order], rows["place"].to_numpy()[order]
            starts = np.concatenate([[0], np.flatnonzero(np.diff(slice_of)) + 1]) if len(order) else order
            parts = [(slice_of[a], places[a:b], ids.take(pa.array(order[a:b]))) for a, b in zip(starts, [*starts[1:], len(order)])]
            yield pa.RecordBatch.from_arrays([
                pa.array([number for number, _, _ in parts], pa.int64()), pa.array([packed(part) for _, part, _ in parts], pa.binary()),
                pa.array([packed(pc.list_value_length(part).to_numpy()) for _, _, part in parts], pa.binary()),
                pa.array([packed(part.flatten().to_numpy()) for _, _, part in parts], pa.binary())], ["found_in", "places", "sizes", "ids"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = docs.mapInArrow(lambda batches: split_words(batches, special_tokens), "slice long, doc_ids array<long>, sizes array<long>, places binary, words array<string>")
    words = texts.select(F.col("slice").alias("found_in"), F.posexplode("words").alias("place", "word"))
    found = words.repartition("word").sortWithinPartitions("word").mapInArrow(encode, "found_in long, places binary, sizes binary, ids binary")
    return texts.drop("words").groupBy("slice").cogroup(found.groupBy("found_in")).applyInArrow(join_ids, "doc_id long, ids array<int>")


def with_text(batch: pa.RecordBatch, table: pa.Array) -> pa.RecordBatch:
    """Join the ids in the last column to their pieces, and replace them by the text that these make."""
    lists = batch.column(batch.num_columns - 1)
    ids = lists.flatten().to_numpy(zero_copy_only=False)
    found = table.take(pa.array(np.where((ids >= 0) & (ids < len(table)), ids, len(table) - 1).astype(np.int32)))
    ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy())])
    places, data = np.frombuffer(found.buffers()[1], np.int64)[ends], found.buffers()[2].to_pybytes()
    texts = [data[a:b].decode("utf-8", "replace") if valid else None for a, b, valid in zip(places, places[1:], lists.is_valid().to_pylist())]
    return pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], [*batch.schema.names[:-1], "text"])


def decode_documents(encoded: DataFrame, vocabulary_file: str | None = None) -> DataFrame:
    """Replace the column ``ids`` by ``text``, what the ids stand for.

    Every id is joined to its piece in a table of the whole vocabulary, which
    each task holds. Other columns stay. Ids that the vocabulary does not have
    stand for nothing; bytes that are no UTF-8 become U+FFFD. Null ids give a
    null text, no ids an empty one.
    """
    path = vocabulary_path(vocabulary_file)
    kept = [field for field in encoded.schema.fields if field.name not in ("ids", "text")]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pieces(path)
        for batch in batches:
            ends = np.cumsum(pc.fill_null(pc.list_value_length(batch.column(batch.num_columns - 1)), 0).to_numpy())
            cuts = np.searchsorted(ends, np.arange(4 * BLOCK, ends.max(initial=0), 4 * BLOCK)) + 1
            cuts = np.unique([0, *cuts, batch.num_rows])
            for first, last in zip(cuts, cuts[1:]):
                yield with_text(batch.slice(first, last - first), table)

    fields = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in kept)
    return encoded.select(*[F.col(f"`{field.name}`") for field in kept], "ids").mapInArrow(decode, f"{fields}{', ' * bool(kept)}text string")
