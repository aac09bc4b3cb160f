"""Whole-text operators against plain Python versions of what they promise."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from creditlens.llm import substring_dedup
from creditlens.llm.fingerprints import PrefixHashes, compare_neighbours
from creditlens.llm.ngram_join import ngram_components
from creditlens.llm.substring_dedup import remove_repeats
from tests.llm.conftest import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def plain_components(rows):
    sets = {}
    for doc_id, text in rows:
        words = WORD.findall((text or "").translate(LOWER))
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} if words else set()
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if label[b] < label[a] and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    label[a], changed = label[b], True
    return {i: (len(sets[i]), label[i]) for i in sets}


def test_components_match_a_comparison_of_all_pairs(spark, odd_docs):
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_components(odd_docs).collect()}
    assert found == plain_components(odd_docs.select("doc_id", "text").collect())


def test_components_of_a_chain_and_of_borderline_pairs(spark):
    words = prose(11, 104).split()
    rows = []
    for i in range(12):  # each next text drops four words at the front and adds four: links only between neighbours
        rows.append((100 - i, " ".join(words[4 * i:] + [f"new{k}" for k in range(4 * i)])))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_components(docs).collect()} == plain_components(rows)


def test_repeated_rows_and_missing_ids_are_defined(spark):
    rows = [(5, prose(1, 30)), (5, prose(1, 30)), (7, prose(1, 30)), (None, prose(1, 30))]
    found = ngram_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(tuple(r) for r in found) == [(5, 26, 5), (7, 26, 5)]


def plain_removal(rows, width=50):
    words = {i: WORD.findall(t or "") for i, t in rows}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - width + 1):
            first.setdefault(tuple(words[i][k:k + width]), i)
    out = {}
    for i, own in words.items():
        gone = set()
        for k in range(len(own) - width + 1):
            if first[tuple(own[k:k + width])] < i:
                gone.update(range(k, k + width))
        out[i] = (len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone))
    return out


def test_removal_matches_a_search_of_all_windows(odd_docs):
    found = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in remove_repeats(odd_docs).collect()}
    assert found == plain_removal(odd_docs.select("doc_id", "text").collect())


def test_a_slice_sends_each_window_on_once():
    rng = np.random.default_rng(3)
    ids, places = np.array([7, 2, 2, 9, 5]), np.array([0, 40, 40, 90, 130, 200])
    hashes = rng.integers(0, 30, 200).astype(np.uint64)
    first, later = substring_dedup.first_holders(ids, places, hashes)
    owners = np.repeat(ids, np.diff(places))
    for value in np.unique(hashes):
        same = hashes == value
        assert owners[same & first].tolist() == [owners[same].min()]
        assert (later[same] == (owners[same] > owners[same].min())).all()
    assert [len(x) for x in substring_dedup.first_holders(ids[:0], places[:1], hashes[:0])] == [0, 0]


def test_removal_intervals_are_maximal_and_cover_what_is_gone(odd_docs):
    for row in remove_repeats(odd_docs).collect():
        ends = [x for span in row["removed"] for x in span]
        assert ends == sorted(set(ends)) and sum(b - a for a, b in row["removed"]) == row["n_removed"]


def test_fingerprints_and_splices(odd_docs):
    rows = sorted(odd_docs.select("doc_id", F.coalesce("text", F.lit(""))).collect())
    found = {r["doc_id"]: r for r in compare_neighbours(odd_docs).collect()}
    assert len(found) == len(rows)
    marks = defaultdict(set)
    unlike = {rows[i][0] for i in (0, 3, 6, 15, 16, 17, 18)}  # followed by a text of other words
    for (doc_id, text), (next_id, after) in zip(rows, rows[1:] + rows[:1]):
        row, quarter = found[doc_id], len(text) // 4
        edited = text[:len(text) - quarter] + after[:quarter]
        assert (row["n_chars"], row["edited_text"]) == (len(text), edited)
        assert row["common_prefix"] == next((i for i, (a, b) in enumerate(zip(text, edited)) if a != b), min(len(text), len(edited)))
        marks[text].add(row["fingerprint"])
        marks[edited].add(row["edited_fingerprint"])
        if len(text) > 1000 and len(set(text)) > 5 and text != after and quarter < len(after):
            assert 0.55 < row["near_edited"] < 0.95
        assert row["near_next"] == 1.0 or text != after
        assert row["near_next"] < 0.3 or doc_id not in unlike
    assert all(len(m) == 1 for m in marks.values())
    assert len({m for own in marks.values() for m in own}) == len(marks)


def test_spans_compare_in_one_step_and_extensions_by_search():
    one, other = "the quick brown fox jumps", "a quick brown fox sleeps"
    a, b = PrefixHashes.of(one), PrefixHashes.of(other)
    assert a.span(4, 19) == b.span(2, 17) != a.span(3, 18)
    assert a.common_extension(4, b, 2) == len("quick brown fox ")


def test_empty_table_gives_no_rows(no_docs):
    for operator in (ngram_components, remove_repeats, compare_neighbours):
        assert operator(no_docs).collect() == []


def test_many_partitions_change_nothing(spark, odd_docs):
    spread = odd_docs.repartition(11)
    for operator in (ngram_components, remove_repeats, compare_neighbours):
        assert Counter(map(str, operator(spread).collect())) == Counter(map(str, operator(odd_docs).collect()))
