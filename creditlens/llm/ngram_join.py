"""Exact similarity join of documents on their sets of word n-grams.

The global order of all n-grams is cut into fragments. Each fragment finds, on
its own, which of its n-grams several documents share and how many do; a
document that shares too few of its n-grams in all cannot be similar to any
other and is out. For the rest, the rarest shared n-grams propose pairs, and
each pair's overlap is counted separately per range of the order and summed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm import postings
from creditlens.llm.components import connected_components
from creditlens.llm.words import MIX_A, MIX_B, mix, slices, window_hashes, words_of
from creditlens.session import materialize

#: Bytes kept of an n-gram's hash, besides what its fragment tells.
HASH_BYTES = 6

#: Ranges of the global order in which overlaps are counted, by how common an n-gram is.
COMMONNESS_CUTS = (8, 16)

SETS = "doc_id long, n_shingles long, digest binary, tokens array<long>"


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-gram hashes of every text, ascending, and where each text's begin.

    A text with fewer words than ``words`` has its whole sequence as its only
    n-gram; one without words has none.
    """
    found = words_of(texts, lower=True)
    counts = np.diff(found.bounds)
    hashes, places = window_hashes(found.hashes, found.bounds, words)
    short = np.flatnonzero((counts > 0) & (counts < words))
    if len(short):
        whole = counts[short].astype(np.uint64) * MIX_B
        for step in range(words - 1):
            more = counts[short] > step
            whole[more] = mix(whole[more] * MIX_A ^ found.hashes[found.bounds[short[more]] + step])
        hashes = np.insert(hashes, places[short], whole)
        extra = np.zeros(len(places), np.int64)
        extra[short + 1] = 1
        places = places + np.cumsum(extra)
    for first, last in zip(places[:-1], places[1:]):
        hashes[first:last].sort()
    keep = np.ones(len(hashes), bool)
    keep[1:] = hashes[1:] != hashes[:-1]
    keep[places[:-1][places[:-1] < len(hashes)]] = True
    return hashes[keep], np.concatenate([[0], np.cumsum(keep)])[places]


def set_digests(hashes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """16 bytes per text that are equal for equal sets."""
    sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes * k), dtype=np.uint64)])[places] for k in (MIX_A, MIX_B)]
    return np.stack([s[1:] - s[:-1] for s in sums], axis=1)


def _shared_sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document: set size, set digest and, if they are enough for a link, the n-grams that others have too.

    A shared n-gram is a number that grows with its commonness. Of equal sets
    that one task meets together, only the first names its n-grams.
    """
    fragments = postings.fragments_for(docs)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text"):
                ids = piece.column(0).to_numpy()
                hashes, places = shingle_sets(piece.column(1), words)
                digests, sizes = set_digests(hashes, places), np.diff(places)
                _, first = np.unique(digests, axis=0, return_index=True)
                chosen = np.zeros(len(ids), bool)
                chosen[first] = True
                own = hashes[np.repeat(chosen, sizes)]
                yield postings.pack(ids[chosen], np.concatenate([[0], np.cumsum(sizes[chosen])]), own, postings.fragment_of(own, fragments), HASH_BYTES)
                # The sets themselves go straight on to their documents, under negative numbers.
                sets = np.column_stack([sizes.astype(np.uint64), digests]).ravel()
                rows = postings.pack(ids, 3 * np.arange(len(ids) + 1), sets, np.repeat(postings.range_of(ids, fragments), 3), 8)
                yield rows.set_column(0, "fragment", pa.array(-1 - rows.column(0).to_numpy(), pa.int32()))

    def meet(table: pa.Table) -> pa.Table:
        fragment = table.column("fragment")[0].as_py()
        if fragment < 0:
            return table
        ids, values = postings.unpack(table, HASH_BYTES)
        order = np.argsort(values, kind="stable")
        values, ids = values[order], ids[order]
        many = np.diff(postings.groups(values))
        common = np.repeat(np.minimum(4 * np.log2(many), 127).astype(np.uint64), many)
        keep = common > 0
        tokens = (common << np.uint64(56) | np.uint64(fragment & 255) << np.uint64(48) | values)[keep]
        ids = ids[keep]
        order = np.argsort(ids, kind="stable")
        starts = postings.groups(ids[order])
        return pa.Table.from_batches([postings.pack(ids[order][starts[:-1]], starts, tokens[order], postings.range_of(ids[order], fragments), 8)])

    out = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("digest", pa.binary()), ("tokens", pa.list_(pa.int64()))])

    def gather(table: pa.Table) -> pa.Table:
        known = pc.less(table.column("fragment"), 0)
        ids, sets = postings.unpack(table.filter(known), 8)
        ids, first = np.unique(ids[::3], return_index=True)
        sets = sets.reshape(-1, 3)[first]
        owners, tokens = postings.unpack(table.filter(pc.invert(known)), 8)
        order = np.lexsort((tokens, owners))
        owners, tokens = owners[order], tokens[order].astype(np.int64)
        fresh = np.ones(len(tokens), bool)
        fresh[1:] = (tokens[1:] != tokens[:-1]) | (owners[1:] != owners[:-1])
        owners, tokens = owners[fresh], tokens[fresh]
        low, high = np.searchsorted(owners, ids), np.searchsorted(owners, ids, "right")
        sizes = sets[:, 0].astype(np.int64)
        enough = (high > low) & (100 * (high - low) >= percent * sizes)
        lists = [tokens[a:b] if keep else None for a, b, keep in zip(low, high, enough)]
        return pa.table([pa.array(ids), pa.array(sizes), pa.array([x.tobytes() for x in sets[:, 1:]], pa.binary()), pa.array(lists, out.field("tokens").type)], schema=out)

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .where("doc_id is not null").mapInArrow(deal, postings.SCHEMA)
            .groupBy("fragment").applyInArrow(meet, postings.SCHEMA)
            .groupBy(F.when(F.col("fragment") < 0, -1 - F.col("fragment")).otherwise(F.col("fragment"))).applyInArrow(gather, SETS))


def _overlapping(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Of the pairs, those similar enough: partial overlaps per range of the order, summed per pair."""
    commonness = lambda t: F.shiftright(t, 56)
    low, high = COMMONNESS_CUTS
    ranges = F.array(F.filter("tokens", lambda t: commonness(t) < low),
                     F.filter("tokens", lambda t: (commonness(t) >= low) & (commonness(t) < high)),
                     F.filter("tokens", lambda t: commonness(t) >= high))
    parts = (sets.select("doc_id", F.posexplode(ranges).alias("part", "tokens")).where("size(tokens) > 0"))
    partial = (pairs.join(parts.toDF("a", "part", "tokens_a"), "a").join(parts.toDF("b", "part", "tokens_b"), ["b", "part"])
               .select("a", "b", "n_a", "n_b", F.size(F.array_intersect("tokens_a", "tokens_b")).alias("overlap")))
    return (partial.groupBy("a", "b").agg(F.sum("overlap").alias("overlap"), F.first(F.expr("n_a + n_b")).alias("total"))
            .where(f"{100 + percent} * overlap >= {percent} * total").select("a", "b"))


def ngram_components(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose n-gram sets are similar, directly or through others.

    ``docs`` needs ``doc_id`` and ``text``; other columns do not matter. Words
    are runs of anything but ASCII white space, A-Z in lower case. Two documents
    link when ``100 * shared >= percent * united`` holds for their distinct
    n-grams of ``words`` words. No pair is missed: every filter used is a bound
    that a linked pair always passes.

    Returns one row per document: ``doc_id``, ``n_shingles`` (size of its set)
    and ``component_id`` (smallest ``doc_id`` it can reach over links, itself
    included). A null or blank text has an empty set and links with nothing.
    Repeated rows of one ``doc_id`` are one document. Rows without ``doc_id``
    take no part. An empty table gives an empty result.
    """
    sets = materialize(_shared_sets(docs, words, percent), "shingle-sets")
    equal = sets.where("n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.min(F.when(F.col("tokens").isNotNull(), F.col("doc_id"))).alias("doc_id"))

    # Places count from the rarest n-gram; those of one document only come first and cannot meet.
    own = "n_shingles - size(tokens)"
    ahead = f"cast(n_shingles - ceil(n_shingles * {percent} / 100) + 1 - ({own}) as int)"
    rare = (sets.where(f"tokens is not null and {ahead} > 0")
            .select("doc_id", "n_shingles", F.expr(own).alias("own"), F.expr(f"slice(tokens, 1, {ahead})").alias("tokens"),
                    F.expr("aggregate(tokens, 0L, (sum, t) -> sum + shiftright(t, 56)) / n_shingles").alias("typical"))
            .join(equal.select("doc_id"), "doc_id")
            .select(F.posexplode("tokens").alias("place", "token"), F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), "typical",
                    F.expr("n_shingles - own - place").alias("rest")).drop("place"))
    rare = materialize(rare, "rare-ngrams")
    fits = (f"a.id <> b.id and 100 * least(a.n, b.n) >= {percent} * greatest(a.n, b.n)"
            f" and {100 + percent} * least(a.rest, b.rest) >= {percent} * (a.n + b.n)")
    pair = [F.expr(x) for x in ("least(a.id, b.id) a", "greatest(a.id, b.id) b", "if(a.id < b.id, a.n, b.n) n_a", "if(a.id < b.id, b.n, a.n) n_b")]

    # First each n-gram's documents against the most typical of them, the one whose n-grams are the
    # commonest: near copies are mostly like the text that they were made from, less like each other.
    hubs = rare.groupBy("token").agg(F.max(F.struct("typical", "id", "n", "rest")).alias("hub"), F.count("*").alias("many")).where("many > 1")
    hubs = hubs.select("token", "hub.*")
    star = rare.alias("a").join(hubs.alias("b"), "token").where(fits).select(*pair).distinct()
    links = materialize(_overlapping(star, sets, percent), "links")
    roots = materialize(connected_components(links), "roots")

    # Then every pair of an n-gram's documents that are not together yet.
    placed = rare.join(roots.withColumnRenamed("node", "id"), "id", "left").withColumn("root", F.coalesce("root", "id"))
    placed = materialize(placed, "placed-ngrams")
    main = (placed.groupBy("token", "root").agg(F.count("*").alias("many"))
            .groupBy("token").agg(F.max_by("root", F.struct("many", "root")).alias("main"), F.count("*").alias("roots"))
            .where("roots > 1").select("token", "main"))
    apart = placed.join(main, "token")
    rest = (apart.where("root <> main").alias("a").join(apart.alias("b"), "token")
            .where(f"a.root <> b.root and (b.root = b.main or a.id < b.id) and {fits}").select(*pair).distinct()
            .join(star.select("a", "b"), ["a", "b"], "left_anti"))
    more = _overlapping(rest, sets, percent)
    merged = more.join(roots.toDF("a", "root_a"), "a", "left").join(roots.toDF("b", "root_b"), "b", "left").select(
        F.coalesce("root_a", "a").alias("a"), F.coalesce("root_b", "b").alias("b"))
    tops = connected_components(merged)

    # Smallest document of every component, through the sets that stand for several documents.
    top = (equal.join(roots.toDF("doc_id", "root"), "doc_id", "left").withColumn("root", F.coalesce("root", "doc_id"))
           .join(tops.toDF("root", "top"), "root", "left").withColumn("top", F.coalesce("top", "root")))
    top = materialize(top.select("digest", "first_id", "top"), "set-components")
    smallest = top.where("top is not null").groupBy("top").agg(F.min("first_id").alias("component_id"))
    named = top.join(smallest, "top", "left").select("digest", F.coalesce("component_id", "first_id").alias("component_id"))
    return sets.select("doc_id", "n_shingles", "digest").join(named, "digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
