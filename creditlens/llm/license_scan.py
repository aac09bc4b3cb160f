"""License notices in documents, recognised by conditional compression.

A passage that repeats a known notice compresses better when the compressor
already knows that notice. Every candidate block is compressed with each
license's usual wordings as raw dictionary. The licenses that save anything are
compared word by word, the largest saving first, and the first whose differences
do not matter wins.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.words import slices


class License(NamedTuple):
    """Wordings of one license; ``#`` in its name and wordings stands for one of its ``versions``.

    ``notices`` count anywhere. ``titles`` count where they fill a line or go on
    from another notice ("... or the Apache License"), ``name`` only in the latter case.
    """

    name: str
    notices: tuple[str, ...]
    titles: tuple[str, ...] = ()
    versions: tuple[str, ...] = ()


def usual_license(name: str, titles: tuple[str, ...], versions: tuple[str, ...] = (), texts: tuple[str, ...] = ()) -> License:
    """A license with the notices that name it by title or identifier, and its own ``texts``."""
    named = [f"{opening} under the {title}" for title in (*titles, name) for opening in ("This work is licensed", "Licensed")]
    return License(name, (*texts, *named, f"SPDX-License-Identifier: {name}"), titles, versions)


#: Conditions of the Creative Commons licenses, as (identifier, title).
CC_CONDITIONS = (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
                 ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))

LICENSES = (
    usual_license("MIT", ("MIT License",), texts=(
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",)),
    usual_license("Apache-#", ("Apache License, Version #",), ("2.0",), (
        "Licensed under the Apache License, Version # (the \"License\"); you may not use this file except in compliance with the License.",)),
    usual_license("GPL-#", ("GNU General Public License, version #", "GNU GPL version #"), ("1.0", "2.0", "3.0"), (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"
        " as published by the Free Software Foundation, either version # of the License")),
    usual_license("LGPL-#", ("GNU Lesser General Public License, version #", "GNU LGPL version #"), ("2.1", "3.0")),
    usual_license("AGPL-#", ("GNU Affero General Public License, version #", "GNU AGPL version #"), ("3.0",)),
    usual_license("MPL-#", ("Mozilla Public License, version #",), ("1.1", "2.0"), (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. #.",)),
    usual_license("EPL-#", ("Eclipse Public License, version #",), ("1.0", "2.0")),
    usual_license("BSD", ("BSD License",), texts=("Redistribution and use in source and binary forms, with or without modification, are permitted",)),
    usual_license("BSD-2-Clause", ("BSD 2-Clause License",)),
    usual_license("BSD-3-Clause", ("BSD 3-Clause License",)),
    usual_license("ISC", ("ISC License",), texts=(
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",)),
    usual_license("BSL-#", ("Boost Software License, Version #",), ("1.0",)),
    usual_license("CC0-1.0", ("CC0 1.0 Universal License",), texts=(
        "To the extent possible under law, the author has waived all copyright and related rights to this work",)),
    *(usual_license(f"CC-{short}-#", (f"Creative Commons {title} # International License",), ("2.0", "2.5", "3.0", "4.0")) for short, title in CC_CONDITIONS),
)

#: Every notice holds one of these; only blocks around them are candidates.
HINT = re.compile(r"licen[cs]e|permission|redistribut|waived|GPL|\b(?:MIT|BSD|Apache|CC.BY)\b", re.IGNORECASE | re.ASCII)

#: Words that may differ between a notice and its wording without changing the license.
NEUTRAL = frozenset("a an and any are as at by code document documents file files for free generic in international is it its material of on or page program"
                    " project public software source terms text the these this to universal unported using v version with work works license #".split())

#: Words that say the same in a notice.
SAME = {"licence": "license", "licenced": "licensed", "noncommercial": "nc", "noderivatives": "nd", "noderivs": "nd", "sharealike": "sa"} | dict.fromkeys(
    "available distributed offered provided published released shared".split(), "licensed")

#: Numbers, the word before a version as in GPLv3, and other words.
WORD = re.compile(r"\d+(?:\.\d+)*|#|[^\W\d_]+?(?=[vV]\d)|[^\W\d_]+")

#: What may stand before a title on its line, or between two notices.
BEFORE_TITLE, BETWEEN = re.compile(r"[\W_]*(?:the\b[\W_]*)?", re.I), re.compile(r"[\W_]*\b(?:and|or)\b[\W_]*(?:the\b[\W_]*)?", re.I)

#: Least share of a wording's words that a notice holds, and words that it may have more.
LEAST_SHARED, SLACK = 0.6, 8

#: Compression without entropy coding of literals, whose jumps in size would hide a short notice.
PARAMETERS = zstandard.ZstdCompressionParameters(
    window_log=17, hash_log=14, min_match=4, target_length=1, strategy=zstandard.STRATEGY_FAST, write_content_size=False)


def _words(text: str) -> list[str]:
    return [SAME.get(w, w) for w in WORD.findall(text.lower())]


@lru_cache(maxsize=8)
def _known(licenses: tuple[License, ...]) -> tuple:
    """A compressor that knows nothing; for each license one that knows it, and its wordings as (kind, words); pairs of words that lead on to a license; all their words."""
    kinds = [[("notice", _words(w)) for w in x.notices] + [("title", _words(w)) for w in x.titles] + [("name", _words(x.name))] for x in licenses]
    knowing = [zstandard.ZstdCompressor(compression_params=PARAMETERS, dict_data=zstandard.ZstdCompressionDict(
        " ".join(w for _, words in wordings for w in words).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)) for wordings in kinds]
    pairs = {pair for wordings in kinds for _, words in wordings for pair in zip(words, words[1:]) if pair[1] not in NEUTRAL}
    return zstandard.ZstdCompressor(compression_params=PARAMETERS), knowing, kinds, pairs, {w for wordings in kinds for _, words in wordings for w in words}


def savings(words: list[str], licenses: tuple[License, ...] = LICENSES) -> list[float]:
    """For each license, the share of the words' compressed size that knowing its wordings saves.

    Runs of words that no license uses count as one mark, or their chance likeness would outweigh a short notice.
    """
    plain, knowing, _, _, used = _known(licenses)
    data = " ".join(word for word, _ in groupby(w if w in used else "~" for w in words)).encode()
    size = len(plain.compress(data))
    return [1 - len(known.compress(data)) / size for known in knowing]


class Match(NamedTuple):
    """Words ``first`` to ``last`` (exclusive) of a block hold ``same`` of a wording's ``size`` words; ``apart`` are in only one of them."""

    same: int
    size: int
    first: int
    last: int
    apart: list[str]
    version: str | None


def _compare(own: list[str], first: int, last: int, at: int, wanted: list[str], key: int) -> Match | None:
    """Align a wording with the words around place ``at``, which holds the wording's word ``key``; all from ``first`` to ``last``."""
    if own[at - key:at - key + len(wanted)] == wanted and first <= at - key <= last - len(wanted):
        return Match(len(wanted), len(wanted), at - key, at - key + len(wanted), [], None)
    low = max(at - key - SLACK, first)
    near = own[low:min(at + len(wanted) - key + SLACK, last)]
    if "#" in wanted:
        near = ["#" if w[0].isdigit() and w not in wanted else w for w in near]
    blocks = [b for b in SequenceMatcher(None, near, wanted, autojunk=False).get_matching_blocks() if b.size]
    first = last = next((i for i, b in enumerate(blocks) if b.a <= at - low < b.a + b.size), None)
    if first is None:
        return None
    gap = lambda i: near[blocks[i].a + blocks[i].size:blocks[i + 1].a]
    while first > 0 and NEUTRAL.issuperset(gap(first - 1)):
        first -= 1
    while last + 1 < len(blocks) and NEUTRAL.issuperset(gap(last)):
        last += 1
    held = {b.b + i: b.a + i for b in blocks[first:last + 1] for i in range(b.size)}
    apart = [w for i, w in enumerate(wanted) if i not in held] + [w for i in range(first, last) for w in gap(i)]
    if len(held) < LEAST_SHARED * len(wanted) or not NEUTRAL.issuperset(apart):
        return None
    slot = held.get(wanted.index("#")) if "#" in wanted else None
    return Match(len(held), len(wanted), low + min(held.values()), low + max(held.values()) + 1, apart, None if slot is None else own[low + slot])


class _Block:
    """A stretch of text by words, in which notices are searched."""

    def __init__(self, text: str, start: int, end: int, licenses: tuple[License, ...]):
        self.text, self.licenses = text, licenses
        found = list(WORD.finditer(text, start, end))
        self.starts, self.ends = [m.start() for m in found], [m.end() for m in found]
        self.words = [SAME.get(w, w) for w in (m[0].lower() for m in found)]
        self.places = defaultdict(list)
        for i, word in enumerate(self.words):
            self.places[word].append(i)

    def _stands(self, kind: str, match: Match, after: int | None) -> bool:
        """Whether a wording of this kind counts at its place; ``after`` is where the notice before it ends."""
        if kind == "notice":
            return True
        start, end = self.starts[match.first], self.ends[match.last - 1]
        if after is not None and BETWEEN.fullmatch(self.text, after, start):
            return True
        line = self.text.rfind("\n", 0, start) + 1 if start - self.starts[0] < 200 else self.text.rfind("\n", start - 200, start) + 1
        stop = self.text.find("\n", end, end + 200)
        rest = self.text[end:end + 200 if stop < 0 else stop]
        return kind == "title" and bool(BEFORE_TITLE.fullmatch(self.text, line, start)) and not re.search(r"\w", rest)

    def _trimmed(self, match: Match) -> Match | None:
        """The match without the end of the sentence before it; None if the next word makes it another license, as in CC BY-NC."""
        if match.last < len(self.words) and (self.words[match.last - 1], self.words[match.last]) in _known(self.licenses)[3]:
            return None
        first = match.first
        while self.words[first] in NEUTRAL and first + 1 < match.last and "." in self.text[self.ends[first]:self.starts[first + 1]]:
            first += 1
        return match._replace(first=first)

    def _confirm(self, which: int, first: int, last: int, after: int | None) -> list[tuple[str, Match]]:
        """Where the words ``first`` to ``last`` hold a wording of one license up to differences that do not matter; the fullest first, without overlap."""
        license, found, whole = self.licenses[which], [], set()
        for kind, wanted in sorted(_known(self.licenses)[2][which], key=lambda x: -len(x[1])):
            telling = [w for w in wanted if w not in NEUTRAL]
            if not telling or any(w not in self.places for w in telling):
                continue
            rarest = min(telling, key=lambda w: len(self.places[w]))
            at = self.places[rarest]
            for place in at[bisect_left(at, first):bisect_left(at, last)]:
                if place in whole:
                    continue
                match = _compare(self.words, first, last, place, wanted, wanted.index(rarest))
                match = match and self._trimmed(match)
                if match:
                    version = match.version and (match.version if "." in match.version else f"{match.version}.0")
                    if (version is None or version in license.versions) and self._stands(kind, match, after):
                        found.append((license.name.replace("-#", f"-{version}" if version else ""), match))
                        if not match.apart:
                            whole.update(range(match.first, match.last))
        chosen, taken = [], set()
        for name, match in sorted(found, key=lambda x: (-x[1].same, x[1].first)):
            if taken.isdisjoint(range(match.first, match.last)):
                taken.update(range(match.first, match.last))
                chosen.append((name, match))
        return sorted(chosen, key=lambda x: x[1].first)

    def notices(self, first: int, last: int, after: int | None) -> list[dict]:
        """Notices among the words ``first`` to ``last``; ``after`` is where the notice before them ends.

        The first license confirmed takes its places; what lies between them is searched in the same way.
        """
        found, parts = [], [(first, last, after)]
        while parts:
            first, last, after = parts.pop()
            if first >= last:
                continue
            goes_on = after is not None and BETWEEN.match(self.text, after, self.ends[last - 1])
            if not goes_on and not HINT.search(self.text, self.starts[first], self.ends[last - 1]):
                continue
            saved = savings(self.words[first:last], self.licenses)
            # A name that goes on from another notice may be too short to save anything.
            for which in sorted((i for i, share in enumerate(saved) if share > 0 or goes_on), key=lambda i: (-saved[i], i)):
                confirmed = self._confirm(which, first, last, after)
                for name, match in confirmed:
                    parts.append((first, match.first, after))
                    first, after = match.last, self.ends[match.last - 1]
                    found.append({"license": name, "start": self.starts[match.first], "end": after, "saving": saved[which],
                                  "shared": match.same / match.size, "differences": match.apart})
                if confirmed:
                    parts.append((first, last, after))
                    break
        return sorted(found, key=lambda notice: notice["start"])


def find_notices(text: str, licenses: tuple[License, ...] = LICENSES) -> list[dict]:
    """All license notices of a text, from left to right without overlap.

    Blocks follow the hint words. Each settles the notices that begin in its own
    stretch and reads on far enough to hold them whole.
    """
    reach = 2 * max((len(wording) for x in licenses for wording in x.notices), default=0)
    notices, settled = [], 0
    hint = HINT.search(text)
    while hint:
        low, own = max(settled, hint.start() - reach), hint.start() + reach
        block = _Block(text, low, own + reach, licenses)
        after = notices[-1]["end"] if notices else None
        found = [n for n in block.notices(0, len(block.words), after) if n["start"] < own]
        notices += found
        settled = max(own, found[-1]["end"] if found else 0)
        hint = HINT.search(text, settled)
    return notices


def scan_licenses(docs: DataFrame, licenses: tuple[License, ...] = LICENSES) -> DataFrame:
    """License notices of every whole text.

    ``docs`` needs ``doc_id`` and ``text``; other columns do not matter. Returns
    one row per notice: ``doc_id``, ``license`` (without version where the notice
    names none), ``start`` and ``end`` (code points, end exclusive), ``saving``
    (share of the block's compressed size that knowing the license saves),
    ``shared`` (share of the words that notice and wording have in common) and
    ``differences`` (words that only one of them has; none may name another license).
    Null and empty texts have no notice, nor has a text that only talks about
    licenses. Repeated rows and rows without ``doc_id`` are scanned like others.
    """
    names = ["license", "start", "end", "saving", "shared", "differences"]
    schema = pa.schema([("doc_id", pa.int64()), *zip(names, [pa.string(), pa.int32(), pa.int32(), pa.float64(), pa.float64(), pa.list_(pa.string())])])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows = [{"doc_id": doc_id, **notice} for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()) if text
                        for notice in find_notices(text, licenses)]
                yield pa.RecordBatch.from_pylist(rows, schema)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        scan, "doc_id long, license string, start int, end int, saving double, shared double, differences array<string>")
