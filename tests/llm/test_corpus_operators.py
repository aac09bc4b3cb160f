"""Row-wise, sampling and model operators against brute force, round trips and held-out rows."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tokenizers

from creditlens.llm import license_scan, pii, quality, ranks, vector_search
from creditlens.llm.mixing import mix_sources, mixed_texts, permuted, source_targets
from creditlens.llm.packing import pack_documents, shortest_pack_first, token_ids
from creditlens.llm.ranks import running_total
from creditlens.llm.url_filter import judge_urls
from tests.llm.conftest import odd_texts, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


# URLs

RULES = [("org", "/", "allow"), ("Example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"),
         ("a.com", "/", "block"), ("net", None, "block"), (None, "/", "block"), ("", "/", "block")]


def plain_verdict(url):
    host = path = ""
    if url is not None and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
    fits = [(len(h) + len(p or ""), len(h), h.lower() + (p or ""), v) for h, p, v in RULES
            if h and (host == h.lower() or host.endswith("." + h.lower())) and path.startswith(p or "")]
    best = max(fits, default=(0, 0, None, "allow"))
    return host, path, best[2], best[3]


def test_urls_match_a_test_of_every_rule(spark):
    urls = [None, "", "no scheme", "http://", "https://EXAMPLE.org/es/1?x=/en/1", "https://www.example.org/en/123#top", "http://example.org/en/2", "https://x.org",
            "http://notexample.org/es/", "https://b.a.com/fr/9", "https://b.com/fr/9", "ftp://net", "http://a.b.net?u=http://x.org/", "://org/", "http://x.org./",
            "http://.org/", "http://ÉXAMPLE.org/es/", "http://example.org//es/", "http://a.com\n/fr/"] * 2
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, host string")
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(pages, spark.createDataFrame(RULES, "host string, path string, verdict string")).collect()}
    assert found == {i: plain_verdict(u) for i, u in enumerate(urls)}


def test_urls_without_rules_or_pages(spark):
    none = spark.createDataFrame([], "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "http://x.org/")], "page_id long, url string")
    assert [(r["rule"], r["verdict"]) for r in judge_urls(pages, none, "block").collect()] == [(None, "block")]
    assert judge_urls(pages.limit(0), none).collect() == []


# Packing

def test_every_token_lands_once_in_a_gapless_sequence(odd_docs):
    reader = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    reader.encode_special_tokens = True
    ids = {r["doc_id"]: [*reader.encode(r["text"] or "", add_special_tokens=False).ids, 0] for r in odd_docs.collect()}
    pieces, at = pack_documents(odd_docs).collect(), defaultdict(int)
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        own = ids[p["doc_id"]]
        assert p["start"] == at[p["doc_id"]] and p["doc_tokens"] == len(own)
        assert p["ids_crc32"] == zlib.crc32(np.array(own[p["start"]:p["start"] + p["length"]], "<u4").tobytes())
        at[p["doc_id"]] += p["length"]
    assert at == {i: len(own) for i, own in ids.items()}
    ends = defaultdict(int)
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == ends[p["sequence_id"]]
        ends[p["sequence_id"]] += p["length"]
    assert max(ends.values()) <= 1024 and sorted(ends) == list(range(len(ends)))


def test_long_white_space_gets_the_ids_of_the_tokenizer():
    folder = os.environ["TOKENIZER_DIR"]
    reader = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    reader.encode_special_tokens = True
    spaces = " " * 2_000_000
    for text in (f"one{spaces}two", spaces, "x\x1c" + " \n\t\u3000\x85" * 30_000 + "\x1d!", f"{spaces[:100_000]}<|endoftext|>{spaces[:100_001]}\n1"):
        assert token_ids(text, os.path.join(folder, "byte_bpe_50k.tiktoken")) == reader.encode(text, add_special_tokens=False).ids


def test_many_pieces_pack_tightly():
    rng = random.Random(5)
    histogram = defaultdict(int)
    for _ in range(50_000):
        histogram[min(int(rng.expovariate(1 / 300)) + 1, 1024)] += 1
    packs = shortest_pack_first(histogram, 1024)
    used = defaultdict(int)
    for lengths, many in packs:
        assert sum(lengths) <= 1024
        for length in lengths:
            used[length] += many
    assert used == histogram
    assert sum(k * v for k, v in histogram.items()) > 0.985 * 1024 * sum(many for _, many in packs)


def test_packing_of_repeats_and_of_nothing(spark, no_docs):
    assert pack_documents(no_docs).collect() == []
    twice = spark.createDataFrame([(1, "same text"), (1, "same text"), (None, None)], "doc_id long, text string")
    pieces = pack_documents(twice, with_ids=True).collect()
    assert len({(p["sequence_id"], p["offset"]) for p in pieces}) == 3 and sorted(len(p["ids"]) for p in pieces)[0] == 1


# Mixing

def test_permutations_and_running_totals(spark, monkeypatch):
    monkeypatch.setattr(ranks, "BUCKET_ROWS", 30)
    for size in (1, 2, 3, 64, 1000):
        assert sorted(permuted(np.arange(size), size, 3).tolist()) == list(range(size))
    rows = spark.createDataFrame([(i % 2, i, i % 7) for i in range(500)], "k int, i int, v int")
    totals = sorted((r["k"], r["before"], r["v"]) for r in running_total(rows, ["k"], rows["v"], ["i"], "before").collect())
    at = {0: 0, 1: 0}
    for k, before, v in sorted(totals, key=lambda t: (t[0], t[1], t[2])):
        assert before == at[k]
        at[k] += v


def plain_targets(sizes, weights, most):
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, full, left = dict.fromkeys(names, 0.0), set(), float(sum(sizes.values()))
    while left > 1e-6:
        open_ = [s for s in names if s not in full]
        total = sum(weight[s] for s in open_)
        share, left = {s: left * weight[s] / total for s in open_}, 0.0
        for s in open_:
            target[s] += share[s]
            if target[s] >= most * sizes[s]:
                left, target[s] = left + target[s] - most * sizes[s], float(most * sizes[s])
                full.add(s)
    return target


@pytest.mark.parametrize("sizes", [{"a": 100, "b": 5, "c": 3000, None: 1}, {"é": 10, "z": 10}, {"a": 7, "b": 0, "c": 1, "d": 2000, "e": 2}, {"x": 0}])
def test_targets_match_repeated_sharing(spark, sizes):
    rows = spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, size long")
    found = {r["source"]: r["target"] for r in source_targets(rows, (1, 2, 3), 3).collect()}
    for source, target in plain_targets(sizes, (1, 2, 3), 3).items():
        assert math.isclose(found[source] or 0.0, target, rel_tol=1e-9, abs_tol=1e-6)


def test_mix_meets_targets_and_repeats_itself(odd_docs, no_docs):
    first, again = ({r["doc_id"]: r for r in mix_sources(d).collect()} for d in (odd_docs, odd_docs.repartition(7)))
    assert first == again and len(first) == odd_docs.count()
    source = {r["doc_id"]: r["source"] for r in odd_docs.collect()}
    taken, size = defaultdict(int), defaultdict(int)
    for doc_id, row in first.items():
        assert 0 <= row["taken"] <= 3 * row["size"]
        taken[source[doc_id]] += row["taken"]
        size[source[doc_id]] += row["size"]
    for doc_id, row in first.items():
        assert row["source_size"] == size[source[doc_id]] and abs(taken[source[doc_id]] - row["target"]) <= 200
    texts = {r["doc_id"]: r["text"] for r in mixed_texts(odd_docs).collect()}
    assert {i: len(WORD.findall(t)) for i, t in texts.items()} == {i: r["taken"] for i, r in first.items() if r["taken"]}
    assert mix_sources(no_docs).collect() == [] == mixed_texts(no_docs).collect()


def test_repeated_rows_and_rows_without_id_have_their_share_of_the_mix(spark):
    texts = [" ".join(f"w{i}.{k}" for k in range(57)) for i in range(60)]
    rows = [(None if i % 3 == 0 else 7 if i % 3 == 1 else i, text, str(i), "ab"[i % 2]) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    mixed = mixed_texts(docs).collect()
    assert sorted(len(r["text"].split()) for r in mixed) == sorted(r["taken"] for r in mix_sources(docs).collect() if r["taken"])
    assert all(set(r["text"].split()) <= set(texts[int(r["lang"])].split()) for r in mixed) and any(r["doc_id"] is None for r in mixed)


# Personal data. All numbers and addresses are made up for the tests.

SAMPLE = "Call +1 (743) 555-3824 or write to bob.x@mail.example.com. Card 4337 1665 9846 4399, host 10.2.3.4, not 10.2.3.400."


def test_patterns_match_their_definition():
    texts = [SAMPLE, "a@b.c.@d.e a@b.com_x@d.e @x.y a@@b.c ..@a-b.c", "1.2.3.4.5.6.7.8 0001.2.3.04 999.1.1.1 1.2.3", "+1+12345678 +1 ) 5 +999999999999999999",
             "4337166598464399 4337166598464398 0000-0000 0000 0000", "é" * 5 + SAMPLE] + [t for t in odd_texts() if t]
    strict = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
    for text in texts:
        if len(text) > 50_000:
            assert pii.base_spans(text) == []
            continue
        expected = []
        for kind, pattern in enumerate(strict):
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                if kind == 0 or kind == 1 and all(int(p) < 256 for p in m[0].split(".")) or kind == 2 and 16 <= len(digits) <= 19 and pii.luhn(digits) or kind == 3 and 8 <= len(digits) <= 15:
                    expected.append((kind, *m.span()))
        assert pii.base_spans(text) == expected


def test_field_finds_other_forms_and_leaves_other_numbers(spark):
    docs = spark.createDataFrame([(1, SAMPLE + " " + prose(1, 300) + " Again: (743) 555-3824, not 123-4567."), (2, "Order 7435553824 is late."), (3, None), (4, "")], "doc_id long, text string")
    for field in (pii.SkipChainField(pii.SHAPE_PRIOR), pii.train_field(docs)):
        found = {r["doc_id"]: r for r in pii.personal_data(docs, field, redact=True).collect()}
        text = docs.first()["text"]
        assert [text[s["start"]:s["end"]] for s in found[1]["spans"] if not s["base"]] == ["(743) 555-3824"]
        assert sum(s["base"] for s in found[1]["spans"]) == 4 and "<card>" in found[1]["text"] and "555-3824" not in found[1]["text"]
        assert [found[i]["spans"] for i in (2, 3, 4)] == [[], [], []] and found[3]["text"] is None


def test_a_form_is_judged_alike_with_and_without_a_match_in_the_text():
    shapes = pii.SHAPE_PRIOR.copy()
    shapes[3, 4] = 5  # a field that has learned to take this form for a phone number
    alone, beside = "Ask 7435553824 now.", "Ask 7435553824 now." + " word" * 50 + " bob.x@mail.example.com"
    assert [pii.find_personal_data(text, pii.SkipChainField(shapes))[1] for text in (alone, beside)] == [[(3, 4, 14)]] * 2


def test_long_texts_take_part_in_fitting(spark):
    docs = spark.createDataFrame([(1, f"{SAMPLE} {prose(1, 6000)} Again: (743) 555-3824.")], "doc_id long, text string")
    assert len(docs.first()["text"]) > 20_000 and not np.array_equal(pii.train_field(docs).shapes, pii.SHAPE_PRIOR)


def test_empty_tables_have_no_personal_data(no_docs):
    assert pii.personal_data(no_docs, pii.train_field(no_docs)).collect() == []


# Quality

def test_quality_learns_from_documents_where_only_a_part_is_junk(spark):
    def junk(seed):
        return prose(seed, 250) + "\n" + " ".join(w.upper() + "!!" for w in prose(seed + 1, 200).split())

    rows = [(i, junk(10 * i) if i % 4 == 0 else prose(10 * i, 100 + i % 300), int(i % 4 != 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.train_quality(docs.drop("quality"), docs.where("doc_id < 300"))
    scores = {r["doc_id"]: r["score"] for r in quality.score_quality(docs, model).collect()}
    assert np.mean([(scores[i] >= 0.5) == (label == 1) for i, _, label in rows if i >= 300]) > 0.95


def test_training_passages_are_bounded(spark, monkeypatch):
    rows = [(i, prose(i, 5000 if i == 3 else 150), i % 2) for i in range(20)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    given = []
    monkeypatch.setattr(quality, "fit", lambda features, places, labels: given.append((len(features), len(labels))))
    for most in (1000, 40, 10):
        quality.train_quality(docs.drop("quality"), docs, most_passages=most)
    assert given == [(19 * 2 + 50, 20), (19 * 2, 19), (10, 5)]


def test_gradients_match_small_changes():
    rng = np.random.default_rng(1)
    features, places, labels = rng.normal(size=(7, quality.KINDS + 3)), np.array([0, 3, 4, 7]), np.array([1.0, 0.0, 1.0])
    model = quality.fit(features, places, labels, epochs=1)
    loss = lambda: -np.mean(np.log(np.where(labels == 1, s := model.score(features, places), 1 - s)))
    for name, slope in model.gradients(features, places, labels).items():
        moved, original = rng.normal(size=np.shape(slope)), model.weights[name]
        model.weights[name] = original + 1e-5 * moved
        high = loss()
        model.weights[name] = original - 1e-5 * moved
        assert math.isclose((high - loss()) / 2e-5, float((slope * moved).sum()), rel_tol=1e-3, abs_tol=1e-7)
        model.weights[name] = original


def test_quality_of_odd_texts_and_without_labels(odd_docs, no_docs, spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.train_quality(odd_docs, none) == 0.5
    labels = odd_docs.selectExpr("doc_id", "cast(doc_id % 2 as int) quality")
    model = quality.train_quality(odd_docs, labels)
    rows = quality.score_quality(odd_docs, model).collect()
    assert len(rows) == odd_docs.count() and all(0 <= r["score"] <= 1 for r in rows)
    by_text = defaultdict(set)
    for r in rows:
        by_text[odd_texts()[(r["doc_id"] - 1) // 3]].add(round(r["score"], 9))
    assert all(len(s) == 1 for s in by_text.values())
    assert quality.score_quality(no_docs, model).collect() == []


# Vectors

def test_search_finds_nearly_all_true_neighbours(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 16))
    points = (centres[rng.integers(0, 30, 3000)] + 0.4 * rng.normal(size=(3000, 16))).astype(np.float32)
    points[500:700] = points[500]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(points)] + [(9001, None, "x"), (9002, [0.0] * 16, "x"), (9003, [float("nan")] * 16, "x"), (9004, [None] * 16, "x"), (9005, [1.0], "x")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string").repartition(5)
    found = defaultdict(list)
    for r in sorted(vector_search.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0 or vec_id > 9000"), sample=2000).collect(), key=lambda r: (r["query_id"], r["rank"])):
        found[r["query_id"]].append((r["score"], r["vec_id"]))
    assert sorted(found) == list(range(0, 3000, 50))
    hits, exact = 0, points.astype(np.float64)
    for q, near in found.items():
        distance = np.sqrt(((exact - exact[q]) ** 2).sum(1))
        true = sorted((d, i) for i, d in enumerate(distance) if i != q)[:10]
        assert len(near) == 10 and near == sorted(near) and all(math.isclose(d, distance[i], abs_tol=1e-12) for d, i in near)
        hits += len({i for _, i in near} & {i for _, i in true})
    assert hits / (10 * len(found)) >= 0.9


def test_search_with_few_or_no_vectors(spark):
    few = spark.createDataFrame([(i, [float(i + 1), 0.0]) for i in range(4)], "vec_id long, embedding array<float>")
    rows = vector_search.nearest_vectors(few, few.where("vec_id = 1")).collect()
    assert [(r["rank"], r["vec_id"], r["score"]) for r in sorted(rows, key=lambda r: r["rank"])] == [(1, 0, 1.0), (2, 2, 1.0), (3, 3, 2.0)]
    assert vector_search.nearest_vectors(few.limit(0), few).collect() == []


# Licenses

def test_notices_with_a_common_opening_are_found():
    notices = {"the MIT License.": "MIT", "CC BY 4.0.": "CC-BY-4.0", "the Apache License, Version 2.0.": "Apache-2.0"}
    for rest, name in notices.items():
        assert [n["license"] for n in license_scan.find_notices(f"This work is licensed under {rest}")] == [name]


def test_a_notice_may_be_wrapped_before_its_first_hint():
    header = ("/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed with this\n"
              " * file, You can obtain one at https://mozilla.org/MPL/2.0/. */\n")
    for text in (header, "import os\n\n" + header + prose(1, 50)):
        assert [(n["license"], text[n["start"]:n["start"] + 11]) for n in license_scan.find_notices(text)] == [("MPL-2.0", "This Source")]


def test_notices_are_told_apart_by_their_wording(spark, no_docs):
    notices = {"Released under the MIT License.": "MIT", "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0", "Licensed under CC BY 4.0": "CC-BY-4.0",
               "this document is licensed under the\nGNU General Public License, version 2.": "GPL-2.0", "LICENSED UNDER THE APACHE LICENSE, VERSION 2.0.": "Apache-2.0",
               "Licensed under the Apache License, Version 1.1.": None, "The license office needs permission.": None, "": None}
    rows = [(i, f"{prose(i, 50)}\n{notice}\n{prose(i + 50, 50)}") for i, notice in enumerate(notices)] + [(99, None), (100, "é\n" + " ".join(notices))]
    found = defaultdict(list)
    for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        found[r["doc_id"]].append(r["license"])
    assert {i: found.get(i, [None]) for i in range(len(notices))} == {i: [x] for i, x in enumerate(notices.values())}
    assert 99 not in found and len(found[100]) == 5
    assert license_scan.scan_licenses(no_docs).collect() == []
