"""Personal data in whole texts: strict patterns, then a skip-chain random field.

Patterns find e-mail addresses, IP addresses, card and phone numbers in their
usual form. The same data often comes back in the same document in another form
(a phone number without its country code), which no pattern alone can tell from
any other number. A conditional random field over the document's candidates
links neighbours and, however far apart, repeated or similar ones; loopy message
passing makes their labels agree.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.words import slices

KINDS = ("email", "ip", "card", "phone")

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: What might be personal data in another form: seven digits or more, or a word with an @.
CANDIDATE = re.compile(r"[+(]?[0-9](?:[ ().-]{0,2}[0-9]){6,}+|(?<![^\s<>(),;:\"'])[^\s@<>(),;:\"']++@[^\s@<>(),;:\"']++")
DIGITS = re.compile(r"[^0-9]+")

#: Labelled documents that the field's weights are fitted on, at most; those of smallest hash.
TRAINING_DOCS = 2000

#: Neighbouring candidates further apart than this do not influence each other.
CHAIN_GAP = 80

Span = tuple[int, int, int]  # kind, start, end


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    while (at := text.find("@", done)) >= 0:
        start = done + len(text[done:at].rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        done = domain.end() if domain else at + 1
        if domain:
            yield start, domain.end()


def base_spans(text: str) -> list[Span]:
    """All personal data in its usual form, by kind, then start; leftmost matches without overlap per kind."""
    found = [(0, a, b) for a, b in _emails(text)]
    found += [(1, *m.span()) for m in IP.finditer(text) if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := DIGITS.sub("", m[0])) <= 19 and luhn(digits):
            found.append((2, *m.span()))
    return found + [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(DIGITS.sub("", m[0])) <= 15]


def shape_of(token: str) -> int:
    """Rough form of a candidate: with @, dotted quad, or by its number of digits."""
    if "@" in token:
        return 0
    digits = len(DIGITS.sub("", token))
    return 1 if re.fullmatch(r"[0-9]+(?:\.[0-9]+){3}", token) else 2 if digits < 10 else 3 if digits < 16 else 4 if digits < 20 else 5


def likeness_key(token: str) -> str:
    """Equal for candidates that may be the same datum in another form."""
    return token.split("@")[0].lower() if "@" in token else DIGITS.sub("", token)[-7:]


#: Starting weights per shape for the labels none, email, ip, card, phone; fitting moves them only as far as the data insist.
SHAPE_PRIOR = np.array([[3, 0, -9, -9, -9], [3, -9, 0, -9, -9], [3, -9, -9, -9, 0], [3, -9, -9, -9, 0], [3, -9, -9, 0, -9], [3, -9, -9, -9, -9]], float)


@dataclass
class SkipChainField:
    """Weights of a form's labels, and of agreement between neighbours and between similar candidates."""

    shapes: np.ndarray
    chain: float = 0.2
    skip: float = 6.0

    def marginals(self, shapes: np.ndarray, known: np.ndarray, edges: np.ndarray, kinds: np.ndarray, rounds: int = 12) -> np.ndarray:
        """Label probabilities of every candidate by loopy message passing.

        ``known`` holds the sure labels and -1 elsewhere; ``edges`` are pairs
        of candidates and ``kinds`` tells neighbours (0) from similar ones (1).
        """
        own = self.shapes[shapes].copy()
        sure = known >= 0
        own[sure] = -30.0
        own[sure, known[sure]] = 0.0
        source, target = np.concatenate([edges, edges[:, ::-1]]).T
        reverse = np.concatenate([np.arange(len(edges)) + len(edges), np.arange(len(edges))])
        agree = np.exp(np.where(np.concatenate([kinds, kinds]) == 1, self.skip, self.chain))[:, None] - 1
        messages = np.zeros((len(source), own.shape[1]))
        for _ in range(rounds):
            belief = own.copy()
            np.add.at(belief, target, messages)
            before = belief[source] - messages[reverse]
            before = np.exp(before - before.max(1, keepdims=True))
            before /= before.sum(1, keepdims=True)
            messages = 0.5 * messages + 0.5 * np.log1p(agree * before)
        belief = own.copy()
        np.add.at(belief, target, messages)
        belief = np.exp(belief - belief.max(1, keepdims=True))
        return belief / belief.sum(1, keepdims=True)


@dataclass
class Candidates:
    """A document's candidates in order and the links between them."""

    spans: list[tuple[int, int]]
    shapes: np.ndarray
    known: np.ndarray
    edges: np.ndarray
    kinds: np.ndarray


def candidates(text: str, base: list[Span]) -> Candidates:
    """Pattern matches, whose labels are sure, and what else looks like data outside them."""
    taken = sorted((start, end, kind) for kind, start, end in base)
    nodes, i = [(start, end, kind + 1) for start, end, kind in taken], 0
    for m in CANDIDATE.finditer(text):
        while i < len(taken) and taken[i][1] <= m.start():
            i += 1
        near = i
        while near < len(taken) and taken[near][0] < m.end() and taken[near][1] <= m.start():
            near += 1
        if near == len(taken) or taken[near][0] >= m.end():
            nodes.append((*m.span(), -1))
    nodes.sort()
    tokens = [text[start:end] for start, end, _ in nodes]
    edges = [(a, a + 1, 0) for a in range(len(nodes) - 1) if nodes[a + 1][0] - nodes[a][1] <= CHAIN_GAP]
    alike = defaultdict(list)
    for node, token in enumerate(tokens):
        alike[likeness_key(token), "@" in token].append(node)
    for group in alike.values():
        edges += [(a, b, 1) for a, b in zip(group, group[1:])]
        sure = next((place for place, node in enumerate(group) if nodes[node][2] > 0), None)
        if sure is not None:
            edges += [(group[sure], node, 1) for place, node in enumerate(group) if abs(place - sure) > 1]
    pairs = np.array(edges, np.int64).reshape(-1, 3)
    return Candidates([(start, end) for start, end, _ in nodes], np.array([shape_of(t) for t in tokens], np.int64),
                      np.array([label for *_, label in nodes], np.int64), pairs[:, :2], pairs[:, 2])


def find_personal_data(text: str, field: SkipChainField) -> tuple[list[Span], list[Span]]:
    """The pattern matches, and what the field adds to them."""
    base = base_spans(text)
    found = candidates(text, base)
    if (found.known >= 0).all():
        return base, []
    chances = field.marginals(found.shapes, found.known, found.edges, found.kinds)
    label = chances.argmax(1)
    return base, sorted((int(label[i]) - 1, *found.spans[i]) for i in np.flatnonzero((found.known < 0) & (label > 0) & (chances[:, 0] < 0.5)))


def train_field(docs: DataFrame, most: int = TRAINING_DOCS, steps: int = 200, rate: float = 0.05, hold: float = 0.02) -> SkipChainField:
    """Fit the field's weights on the corpus itself, by pseudo-likelihood.

    The labels are those that the patterns give. Each candidate is predicted
    from its form and from its neighbours' labels. ``hold`` pulls the weights
    back to their starting values. At most ``most`` documents with a match,
    those of smallest hash, send counts to the driver; without any, the starting
    weights stay.
    """

    def observe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(0).to_pylist():
                found = candidates(text, base_spans(text))
                labels = np.maximum(found.known, 0)
                votes = np.zeros((len(labels), 2, 5), int)
                for (a, b), kind in zip(found.edges, found.kinds):
                    votes[a, kind, labels[b]] += 1
                    votes[b, kind, labels[a]] += 1
                rows += [{"shape": int(shape), "label": int(label), "votes": own.tolist()}
                         for shape, label, own in zip(found.shapes, labels, np.minimum(votes, 3).reshape(-1, 10))]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("shape", pa.int32()), ("label", pa.int32()), ("votes", pa.list_(pa.int32()))]))

    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    chosen = (docs.where("doc_id is not null and text rlike '@|[0-9]{3}'").select("doc_id").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))  # ids alone meet in one place
    some = docs.join(F.broadcast(chosen), "doc_id").select("text")
    rows = some.mapInArrow(observe, "shape int, label int, votes array<int>").groupBy("shape", "label", "votes").count().collect()
    field = SkipChainField(SHAPE_PRIOR.copy())
    if not rows:
        return field
    rows = sorted(rows)
    shape, label = np.array([r["shape"] for r in rows]), np.array([r["label"] for r in rows])
    votes = np.array([r["votes"] for r in rows], float).reshape(-1, 2, 5)
    share = np.array([r["count"] for r in rows], float)
    share /= share.sum()
    start, weights = np.array([field.chain, field.skip]), np.array([field.chain, field.skip])
    for _ in range(steps):
        raw = field.shapes[shape] + np.einsum("k,nkl->nl", weights, votes)
        chance = np.exp(raw - raw.max(1, keepdims=True))
        chance /= chance.sum(1, keepdims=True)
        error = -chance
        error[np.arange(len(label)), label] += 1
        error *= share[:, None]
        slope = np.zeros_like(field.shapes)
        np.add.at(slope, shape, error)
        field.shapes += rate * (slope - hold * (field.shapes - SHAPE_PRIOR))
        weights = weights + rate * (np.einsum("nl,nkl->k", error, votes) - hold * (weights - start))
    field.chain, field.skip = (float(w) for w in weights)
    return field


SPANS = "array<struct<kind:string,start:int,end:int,base:boolean>>"


def personal_data(docs: DataFrame, field: SkipChainField, redact: bool = False) -> DataFrame:
    """Find personal data in every whole text.

    ``docs`` needs ``doc_id`` and ``text``; other columns do not matter. Returns
    one row per input row: ``doc_id`` and ``spans``, by kind (email, ip, card,
    phone), then start; places are code points, ends exclusive, and ``base``
    tells pattern matches from what the field adds. Added spans never overlap a
    match. A null or empty text has none. Repeated rows are searched each.
    With ``redact`` there is also ``text``, in which every span is replaced by
    its kind in angle brackets.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                spans, texts = [], []
                for text in part.column(1).to_pylist():
                    base, more = find_personal_data(text or "", field)
                    own = sorted([(*span, True) for span in base] + [(*span, False) for span in more])
                    spans.append([{"kind": KINDS[k], "start": a, "end": b, "base": sure} for k, a, b, sure in own])
                    texts.append(_redacted(text, own) if redact else None)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(spans, kind), *[pa.array(texts, pa.string())] * redact],
                                                 ["doc_id", "spans", *["text"] * redact])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        search, f"doc_id long, spans {SPANS}" + ", text string" * redact)


def _redacted(text: str | None, spans: list[tuple[int, int, int, bool]]) -> str | None:
    done, parts = 0, []
    for start, end, kind in sorted((a, b, k) for k, a, b, _ in spans):
        if start >= done:
            parts += [text[done:start], f"<{KINDS[kind]}>"]
        done = max(done, end)
    return "".join(parts) + text[done:] if parts else text


def masked_documents(docs: DataFrame, field: SkipChainField) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose ``text`` names only the kind of personal data."""

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = []
                for text in part.column("text").to_pylist():
                    base, more = find_personal_data(text or "", field)
                    texts.append(_redacted(text, [(*span, True) for span in base + more]))
                yield part.set_column(part.schema.get_field_index("text"), part.schema.field("text"), pa.array(texts, part.schema.field("text").type))

    return docs.mapInArrow(mask, docs.schema)
