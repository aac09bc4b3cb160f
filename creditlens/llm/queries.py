"""Corpus jobs over a data folder, one per operator: read the table, run the operator, shape the result."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm import (
    bpe, fingerprints, license_scan, mixing, ngram_join, packing, pii, prefix_trie, quality, substring_dedup, url_filter, vector_search, whitening)

#: Host (with its subdomains), path start and verdict of the pages to allow or block.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their five-word shingles."""
    return ngram_join.ngram_components(_table(spark, data_dir, "documents"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of its splice with the next one, with their likeness."""
    found = fingerprints.compare_neighbours(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_chars", F.sha2(F.col("edited_text").cast("binary"), 256).alias("edited_sha256"),
                        "fingerprint", "edited_fingerprint", "near_edited", "near_next", "common_prefix")


def url_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(_table(spark, data_dir, "pages").select("page_id", "url"), rules).drop("url")


def substring_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses when passages of 50 words that an earlier document holds are cut."""
    found = substring_dedup.remove_repeats(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document a mix of all sources to target weights takes."""
    return mixing.mix_sources(_table(spark, data_dir, "documents"))


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every token of every document goes in sequences of 1,024."""
    return packing.pack_documents(_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels outside the held-out fifth."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = quality.train_quality(docs, _table(spark, data_dir, "labels").where(~held_out))
    return quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= quality.ACCEPTED, 1).otherwise(0).alias("predicted"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, searched among all."""
    vectors = _table(spark, data_dir, "embeddings")
    return vector_search.nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in every document: counts of the pattern matches, their digest, and all places."""
    docs = _table(spark, data_dir, "documents")
    found = pii.personal_data(docs, pii.train_field(docs))
    place = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    base = F.filter("spans", lambda s: s["base"])
    kinds = F.transform(base, lambda s: s["kind"])
    return found.select("doc_id", *[(F.size(base) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in pii.KINDS],
                        F.sha2(F.array_join(F.transform(base, place), ",").cast("binary"), 256).alias("base_sha256"),
                        F.array_join(F.transform("spans", place), ",").alias("spans"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in all documents."""
    return license_scan.scan_licenses(_table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the eight leading components of all, each scaled to unit variance.

    ``deviation`` is null where it does not fit a long.
    """
    found = whitening.whiten(_table(spark, data_dir, "embeddings"), steps=1024, origin=100_000)
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    encoded = bpe.encode_documents(_table(spark, data_dir, "documents")).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids.cast("binary"), 256).alias("ids_sha256"), "ids")
    return bpe.decode_documents(encoded).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per node of its ids, which come in parts and in order; a part is all that is held at a time."""
    node, digest = None, None
    for batch in batches:
        done: dict[str, list] = {"node": [], "ends_sha256": []}
        for next_node, ids in zip(*(column.to_pylist() for column in batch.columns)):
            if next_node != node:
                if digest:
                    done["node"].append(node)
                    done["ends_sha256"].append(digest.hexdigest())
                node, digest = next_node, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(",".join(map(str, ids)).encode())
        yield pa.RecordBatch.from_pydict(done, pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())]))
    if digest:
        yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [digest.hexdigest()]})


def conversation_beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every beginning that conversations share, with what sharing it saves and a digest of the conversations that end there."""
    nodes, ends = prefix_trie.prefix_trie(turns, conversations)
    digests = (ends.repartition("node").sortWithinPartitions("node", F.col("conv_ids")[0])
               .mapInArrow(_digest_ends, "node binary, ends_sha256 string"))
    return nodes.join(digests, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))
