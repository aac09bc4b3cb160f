"""Mixing of sources to target weights, in blocks of fixed length.

The words of a source, document after document, are cut into numbered blocks.
The mix is a row of slots, each holding one block. A pseudorandom permutation
deals the slots to the sources, so every output shard gets multinomial source
counts, conditioned on totals that meet the targets. A second permutation per
source turns its n-th slot into a block number, and blocks and documents meet
by that number. All of it follows from the data and a seed, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.llm.names import unused_name
from creditlens.llm.ranks import running_total
from creditlens.llm.words import MIX_A, mix, slices, words_of
from creditlens.session import materialize

WORD = r"[^\x20\x09-\x0D]+"

#: Words in a block and slots in an output shard.
BLOCK_WORDS, SHARD_SLOTS = 64, 4096


def permuted(index: np.ndarray, size: int, seed: int) -> np.ndarray:
    """Where a pseudorandom permutation of ``range(size)`` sends each index (a Feistel network)."""
    half = np.uint64(max((int(size - 1).bit_length() + 1) // 2, 1))
    low = (np.uint64(1) << half) - np.uint64(1)
    out, live = index.astype(np.uint64), np.arange(len(index))
    while len(live):
        left, right = out[live] >> half, out[live] & low
        for step in range(4):
            left, right = right, left ^ mix(right * MIX_A + np.uint64(seed * 8 + step)) & low
        out[live] = left << half | right
        live = live[out[live] >= size]  # outside the range: on to the next in its cycle
    return out.astype(np.int64)


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most_repeats: int) -> DataFrame:
    """One row per source: ``source_no``, ``source``, ``source_size``, ``target``.

    Sources in code-point order, null last, take the ``weights`` in turn and
    share the whole size by them. No target exceeds ``most_repeats`` times its
    source; what is above is shared again among the others, by weight.
    """
    every = Window.orderBy(F.asc_nulls_last("source"))
    full = Window.orderBy("room", "source_no")
    table = F.array(*[F.lit(float(w)) for w in weights])
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("source_no", F.row_number().over(every) - 1)
               .withColumn("weight", F.get(table, F.col("source_no") % len(weights)))
               .withColumn("cap", F.col("source_size") * most_repeats).withColumn("room", F.col("cap") / F.col("weight")))
    everything = Window.partitionBy()
    # Sources fill up in the order of cap over weight; the first that stays below its cap sets the common rate.
    before = full.rowsBetween(Window.unboundedPreceding, -1)
    after = full.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    sources = (sources.withColumn("rate", (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0))) / F.sum("weight").over(after))
               .withColumn("rate", F.max(F.when(F.col("rate") <= F.col("room"), F.col("rate"))).over(everything)))
    return sources.select("source_no", "source", "source_size", F.least(F.col("cap").cast("double"), F.col("rate") * F.col("weight")).alias("target"))


def _taken_blocks(docs: DataFrame, weights: tuple[float, ...], most_repeats: int, seed: int, keys: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Documents with their source's figures, and which of their words the mix takes how often; both with the columns ``keys``."""
    spark = docs.sparkSession
    sizes = materialize(docs.select(*keys, F.xxhash64(F.col("text").cast("string")).alias("digest"), F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                                    F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    targets = source_targets(sizes, weights, most_repeats)
    rows = sorted(targets.where("source_size > 0").collect())  # one row per source
    blocks = np.array([-(-r["source_size"] // BLOCK_WORDS) for r in rows], np.int64)
    slots = np.array([min(round(r["target"] * n / r["source_size"]), most_repeats * int(n)) for r, n in zip(rows, blocks)], np.int64)
    numbers, ends = np.array([r["source_no"] for r in rows]), np.cumsum(slots)
    total = int(slots.sum())

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = batch.column(0).to_numpy()
            ticket = permuted(slot, total, seed)
            which = np.searchsorted(ends, ticket, "right")
            nth = ticket - (ends - slots)[which]
            block = np.zeros(len(slot), np.int64)
            for s in np.unique(which):
                mine = which == s
                block[mine] = permuted(nth[mine] % blocks[s], int(blocks[s]), seed + 1 + int(numbers[s]))
            yield pa.RecordBatch.from_arrays([pa.array(slot // SHARD_SLOTS), pa.array(slot), pa.array(numbers[which].astype(np.int32)), pa.array(block)],
                                             ["shard", "slot", "source_no", "block"])

    drawn = (spark.range(total).mapInArrow(draw, "shard long, slot long, source_no int, block long")
             .groupBy("source_no", "block").agg(F.count("*").alias("copies")))
    known = materialize(sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop(targets["source"]), "sized-documents")
    placed = running_total(known, ["source_no"], F.col("size"), ["doc_id", "size", "digest"], "at").withColumn("end", F.expr("at + size"))
    spans = (placed.where("size > 0").select(*keys, "source_no", "at", "end", F.explode(
        F.expr(f"sequence(at div {BLOCK_WORDS}, (end - 1) div {BLOCK_WORDS})")).alias("block"))
        .join(drawn, ["source_no", "block"])
        .select(*keys, "source_no", "at", "copies", F.expr(f"greatest(block * {BLOCK_WORDS} - at, 0)").alias("first"),
                F.expr(f"least((block + 1) * {BLOCK_WORDS}, end) - at").alias("last")))
    return placed, spans


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most_repeats: int = 3, seed: int = 0) -> DataFrame:
    """How much of every document a mix of the sources takes.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; other columns do not
    matter. A document's size is its number of words. Returns one row per input
    row: ``doc_id``, ``size``, ``source_size``, ``target`` (of its source, see
    ``source_targets``) and ``taken`` (its words in the mix, repeats counted),
    never more than ``most_repeats`` times its size. Null texts have size 0 and
    are taken 0 times; a null source is one of its own. Repeated rows count each.
    A table without any words takes nothing and has targets of 0.
    """
    placed, spans = _taken_blocks(docs, weights, most_repeats, seed)
    taken = spans.groupBy("source_no", "at").agg(F.sum(F.expr("copies * (last - first)")).alias("taken"))
    held = placed.where("size > 0").join(taken, ["source_no", "at"], "left").unionByName(
        placed.where("size = 0").withColumn("taken", F.lit(0).cast("long")))
    return held.select("doc_id", "size", "source_size", F.coalesce("target", F.lit(0.0)).alias("target"), F.coalesce("taken", F.lit(0)).alias("taken"))


def mixed_texts(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most_repeats: int = 3, seed: int = 0) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose ``text`` is what the mix takes of it; rows it takes nothing of are left out.

    The passages keep their own white space; second and third helpings follow
    the first, each on a new line. Repeated rows and rows without ``doc_id`` each
    have a share of their own, as in ``mix_sources``.
    """
    columns = docs.columns
    row, pieces = unused_name("row_", columns), unused_name("spans_", columns)
    # Written once, so that a row keeps its number: neither ids nor texts tell all rows apart.
    numbered = materialize(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    _, spans = _taken_blocks(numbered, weights, most_repeats, seed, (row,))
    wanted = spans.groupBy(row).agg(F.array_sort(F.collect_list(F.struct("first", "last", "copies"))).alias(pieces))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, texts = words_of(part.column("text")), []
                data = words.data.tobytes()
                for low, spans in zip(words.bounds, part.column(pieces).to_pylist()):
                    passages = []
                    for helping in range(most_repeats):
                        last = None
                        for span in (s for s in spans if s["copies"] > helping):
                            first = words.starts[low + span["first"]]
                            end = words.ends[low + span["last"] - 1]
                            if span["first"] == last:
                                passages[-1] = (passages[-1][0], end)
                            else:
                                passages.append((first, end))
                            last = span["last"]
                    texts.append(b"\n".join(data[a:b] for a, b in passages).decode())
                field = part.schema.field("text")
                yield part.select(columns).set_column(columns.index("text"), field, pa.array(texts, field.type))

    return numbered.join(wanted, row).select(*columns, pieces).mapInArrow(cut, docs.schema)
