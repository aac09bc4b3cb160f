"""The corpus pipeline, stage by stage, on a small folder that the test writes."""

from __future__ import annotations

import re

import corpus_pipeline
from tests.llm.conftest import SCHEMA, prose


def test_every_stage_takes_effect_and_keeps_clean_documents(spark, tmp_path):
    texts = {i: prose(i, 150 + i) for i in range(60)}
    texts |= {i: " ".join(w.upper() + "!!" for w in prose(i, 200).split()) for i in range(60, 90)}  # junk
    texts[90] = texts[0] + " one more"
    texts[91] = prose(91, 120) + " bob.x@mail.example.com"  # made-up address
    texts |= {92: None, 93: ""}
    rows = [(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(not 60 <= i < 90), 0) for i in range(90)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        before = docs
        stage(spark, before, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        if name != "packing":
            assert docs.columns == before.columns
            seen[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert set(range(60)) | {90, 91} <= set(seen["quality"]) and not set(range(60, 90)) & set(seen["quality"])
    assert set(seen["quality"]) - set(seen["near duplicates"]) == {90}
    assert seen["personal data"][91].endswith("<email>") and seen["personal data"][5] == texts[5]
    words = {i: set(re.findall(r"\S+", t)) for i, t in seen["source mix"].items()}
    assert words and all(w <= set((seen["personal data"][i] or "").split()) for i, w in words.items())
    assert {r["doc_id"] for r in docs.collect()} == set(seen["source mix"])


def test_stages_accept_an_empty_table(spark, no_docs, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, no_docs, str(tmp_path)).collect() == []
