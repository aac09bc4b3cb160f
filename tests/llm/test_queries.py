"""The corpus jobs over a data folder: columns, one row where one is due, and digests that can be worked out again."""

from __future__ import annotations

import hashlib
import re
import zlib

import duckdb
import pytest

from creditlens.llm import queries
from creditlens.llm.mixing import mixed_texts
from creditlens.llm.url_filter import judge_urls


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(small_dir):
    return {doc_id: text or "" for doc_id, text in duckdb.sql(f"SELECT doc_id, text FROM '{small_dir}/documents.parquet'").fetchall()}


def rows_of(df, columns):
    assert df.columns == columns.split()
    return df.collect()


def test_fingerprints_of_edited_texts(spark, small_dir, texts):
    ids = sorted(texts)
    rows = rows_of(queries.document_fingerprints(spark, small_dir), "doc_id n_chars edited_sha256 fingerprint edited_fingerprint near_edited near_next common_prefix")
    following = dict(zip(ids, [*ids[1:], ids[0]]))
    edited = lambda i: texts[i][:len(texts[i]) - len(texts[i]) // 4] + texts[following[i]][:len(texts[i]) // 4]
    assert {r.doc_id: (r.n_chars, r.edited_sha256) for r in rows} == {i: (len(texts[i]), sha(edited(i))) for i in ids}
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in rows)


def test_urls(spark, small_dir):
    rows = rows_of(queries.url_filters(spark, small_dir), "page_id host path rule verdict")
    fits = lambda r, host, path: (r.host == host or r.host.endswith("." + host)) and r.path.startswith(path)
    for r in rows:
        found = [(len(host + path), host + path, verdict) for host, path, verdict in queries.URL_RULES if fits(r, host, path)]
        assert (r.rule, r.verdict) == (max(found)[1:] if found else (None, "allow"))


def test_repeated_passages(spark, small_dir, texts):
    first, expected = {}, {}
    for doc_id in sorted(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[doc_id])
        windows = [tuple(words[i:i + 50]) for i in range(len(words) - 49)]
        cut = {i + j for i, window in enumerate(windows) if first.get(window, doc_id) < doc_id for j in range(50)}
        for window in windows:
            first.setdefault(window, doc_id)
        expected[doc_id] = (len(words), len(cut), sha(" ".join(w for i, w in enumerate(words) if i not in cut)))
    rows = rows_of(queries.substring_dedup_report(spark, small_dir), "doc_id n_words n_removed kept_sha256")
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in rows} == expected


def test_near_duplicates(spark, small_dir, texts):
    shingles = {}
    for doc_id, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles[doc_id] = {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, bool(words)))}
    group = {i: i for i in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and group[a] != group[b] and 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b]) > 0:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    rows = rows_of(queries.ngram_jaccard_join(spark, small_dir), "doc_id n_shingles component_id")
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(shingles[i]), group[i]) for i in texts}


def test_token_digests(spark, small_dir, texts):
    rows = rows_of(queries.byte_pair_round_trip(spark, small_dir), "doc_id n_tokens ids_sha256 decoded_sha256")
    assert {r.doc_id: r.decoded_sha256 for r in rows} == {i: sha(text) for i, text in texts.items()}
    packed = rows_of(queries.sequence_packing(spark, small_dir), "doc_id start length ids_crc32 doc_tokens sequence_id offset")
    assert {r.doc_id: r.doc_tokens for r in packed} == {r.doc_id: r.n_tokens + 1 for r in rows}


def test_mix_quality_and_personal_data_cover_every_document(spark, small_dir, texts):
    mix = rows_of(queries.source_mix(spark, small_dir), "doc_id size source_size target taken")
    assert all(0 <= r.taken <= 3 * r.size for r in mix)
    quality = rows_of(queries.quality_scores(spark, small_dir), "doc_id held_out score predicted")
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) and r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in quality)
    private = rows_of(queries.personal_data_report(spark, small_dir), "doc_id n_email n_ip n_card n_phone base_sha256 spans")
    for r in private:
        if r.n_email + r.n_ip + r.n_card + r.n_phone == len([s for s in r.spans.split(",") if s]):
            assert r.base_sha256 == sha(r.spans)
    for rows in (mix, quality, private):
        assert sorted(r.doc_id for r in rows) == sorted(texts)


def test_vectors_and_licenses(spark, small_dir):
    near = rows_of(queries.nearest_embeddings(spark, small_dir), "query_id rank vec_id score")
    assert near and all(r.query_id % 100 == 0 and r.vec_id != r.query_id for r in near)
    white = rows_of(queries.whitened_embeddings(spark, small_dir), "vec_id component n deviation whitened explained identity_error")
    assert white and max(r.identity_error for r in white) < 1e-4
    assert queries.license_notices(spark, small_dir).columns[0] == "doc_id"


def test_extra_columns_may_have_any_name(spark):
    extra = {name: "kept" for name in ("best", "row_", "SPANS_", "short", "digest")}
    page = spark.createDataFrame([{"url": "http://a.example.org/es/1", **extra}])
    row = judge_urls(page, spark.createDataFrame(queries.URL_RULES, "host string, path string, verdict string")).first()
    assert row.verdict == "block" and all(row[name] == "kept" for name in extra)
    doc = spark.createDataFrame([{"doc_id": 1, "text": "one two", "source": "a", **extra}])
    row = mixed_texts(doc).first()
    assert row.text and all(row[name] == "kept" for name in extra)
