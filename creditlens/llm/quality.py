"""Document quality by attention-based multiple-instance learning.

Only whole documents carry labels, while junk may fill just a part of one. So
every passage is encoded on its own, gated attention learns from the document
labels which passages matter, and the weighted sum of the passages is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.words import slices, words_of
from creditlens.session import materialize

#: Words in a passage, and the sizes of its encoding and of the attention layer.
PASSAGE_WORDS, ENCODED, ATTENTION = 100, 24, 12

#: At most so many labelled documents are used to fit; those of smallest hash.
TRAINING_DOCS = 4000

#: And at most so many of their passages, about 100 MB of features.
TRAINING_PASSAGES = 200_000

#: Documents that score less are rejected.
ACCEPTED = 0.3

#: Bytes counted one by one; all bytes of longer characters count together.
KINDS = 129


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and where each text's begin.

    A text without words is one empty passage. Features: how often each byte
    occurs per byte, mean word length, share of distinct words and fill.
    """
    words = words_of(texts)
    counts = np.diff(words.bounds)
    places = np.concatenate([[0], np.cumsum(np.maximum(-(-counts // PASSAGE_WORDS), 1))])
    total = int(places[-1])
    nth = np.arange(len(words.starts)) - np.repeat(words.bounds[:-1], counts)
    owner = np.repeat(places[:-1], counts) + nth // PASSAGE_WORDS
    begins = np.zeros(total, np.int64)
    begins[owner[nth % PASSAGE_WORDS == 0]] = words.starts[nth % PASSAGE_WORDS == 0]
    begins[places[:-1]] = words.offsets[:-1]
    passage = np.repeat(np.arange(total) * KINDS, np.diff(begins, append=len(words.data)))
    bytes_in = np.bincount(passage + np.minimum(words.data, KINDS - 1), minlength=total * KINDS).reshape(total, KINDS)
    n_words = np.maximum(np.bincount(owner, minlength=total), 1)
    size = np.maximum(bytes_in.sum(1), 1)
    seen = np.sort(owner.astype(np.uint64) << np.uint64(40) | words.hashes >> np.uint64(24))
    fresh = np.ones(len(seen), bool)
    fresh[1:] = seen[1:] != seen[:-1]
    distinct = np.bincount((seen[fresh] >> np.uint64(40)).astype(np.int64), minlength=total)
    rest = np.stack([size / n_words / 10, distinct / n_words, np.log1p(n_words) / 5], axis=1)
    return np.concatenate([np.sqrt(bytes_in / size[:, None]), rest], axis=1).astype(np.float32), places


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class PassageModel:
    """Encoder, gated attention and output weights; ``mean`` and ``scale`` fit the features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def _forward(self, features: np.ndarray, places: np.ndarray) -> tuple:
        w = self.weights
        x = (features - self.mean) / self.scale
        encoded = np.tanh(x @ w["encode"] + w["encode0"])
        content, gate = np.tanh(encoded @ w["content"]), _sigmoid(encoded @ w["gate"])
        raw = content * gate @ w["attend"]
        sizes = np.diff(places)
        share = np.exp(raw - np.repeat(np.maximum.reduceat(raw, places[:-1]), sizes))
        share /= np.repeat(np.add.reduceat(share, places[:-1]), sizes)
        pooled = np.add.reduceat(share[:, None] * encoded, places[:-1])
        return x, encoded, content, gate, share, pooled, _sigmoid(pooled @ w["out"] + w["out0"])

    def score(self, features: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every text."""
        return self._forward(features, places)[-1] if len(places) > 1 else np.zeros(0)

    def gradients(self, features: np.ndarray, places: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss."""
        w, sizes = self.weights, np.diff(places)
        x, encoded, content, gate, share, pooled, score = self._forward(features, places)
        error = (score - labels) / len(labels)
        to_pooled = np.repeat(error[:, None] * w["out"], sizes, axis=0)
        gain = share * (encoded * to_pooled).sum(1)
        to_raw = gain - share * np.repeat(np.add.reduceat(gain, places[:-1]), sizes)
        to_content = to_raw[:, None] * w["attend"] * gate * (1 - content ** 2)
        to_gate = to_raw[:, None] * w["attend"] * content * gate * (1 - gate)
        to_encoded = (share[:, None] * to_pooled + to_content @ w["content"].T + to_gate @ w["gate"].T) * (1 - encoded ** 2)
        return {"encode": x.T @ to_encoded, "encode0": to_encoded.sum(0), "content": encoded.T @ to_content, "gate": encoded.T @ to_gate,
                "attend": (content * gate).T @ to_raw, "out": pooled.T @ error, "out0": error.sum()}


def fit(features: np.ndarray, places: np.ndarray, labels: np.ndarray, epochs: int = 40, batch: int = 128, rate: float = 0.004,
        decay: float = 1e-3, seed: int = 7) -> PassageModel:
    """Fit by Adam on shuffled batches of whole documents; the same input gives the same model."""
    rng = np.random.default_rng(seed)
    draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape)
    model = PassageModel(features.mean(0), features.std(0) + 0.01, {
        "encode": draw(features.shape[1], ENCODED), "encode0": np.zeros(ENCODED), "content": draw(ENCODED, ATTENTION), "gate": draw(ENCODED, ATTENTION),
        "attend": draw(ATTENTION), "out": draw(ENCODED), "out0": np.zeros(())})
    first, second = ({k: np.zeros_like(v) for k, v in model.weights.items()} for _ in range(2))
    step = 0
    sizes = np.diff(places)
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for docs in np.array_split(order, -(-len(order) // batch)):
            own = np.concatenate([[0], np.cumsum(sizes[docs])])
            rows = np.repeat(places[docs] - own[:-1], sizes[docs]) + np.arange(own[-1])
            step += 1
            for name, slope in model.gradients(features[rows], own, labels[docs]).items():
                first[name] = 0.9 * first[name] + 0.1 * slope
                second[name] = 0.999 * second[name] + 0.001 * slope ** 2
                move = first[name] / (1 - 0.9 ** step) / (np.sqrt(second[name] / (1 - 0.999 ** step)) + 1e-8)
                model.weights[name] = model.weights[name] - rate * (move + decay * model.weights[name])
    return model


def train_quality(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCS, most_passages: int = TRAINING_PASSAGES) -> PassageModel | float:
    """Fit the model on labelled documents.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``quality`` (0 or 1; null rows are left out). At most ``most`` documents,
    those of smallest hash, reach the driver as passage features; a document with
    which they would have more than ``most_passages`` passages is left out. Of
    repeated rows of one ``doc_id`` the one with the fewest passages counts. With
    fewer than two label values there is nothing to learn: the result is then the
    share of label 1, or 0.5 without any label.
    """
    chosen = (labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                features, places = passages(part.column(2))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(
                    [features[a:b].tobytes() for a, b in zip(places[:-1], places[1:])], pa.binary())], ["doc_id", "quality", "features"])

    encoded = (docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")
               .select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality"), "text")
               .mapInArrow(encode, "doc_id long, quality int, features binary")
               .groupBy("doc_id", "quality").agg(F.min(F.struct(F.length("features").alias("size"), "features")).alias("best")))
    encoded = materialize(encoded.select("doc_id", "quality", "best.*"), "passage-features")
    fitting, room = [], most_passages * (KINDS + 3) * 4
    for doc_id, size in encoded.orderBy(F.xxhash64("doc_id"), "doc_id").select("doc_id", "size").collect():  # at most ``most`` rows
        if size <= room:
            fitting.append(doc_id)
            room -= size
    rows = encoded.where(F.col("doc_id").isin(fitting)).select("doc_id", "quality", "features").toArrow().sort_by("doc_id")
    target = rows.column("quality").to_numpy().astype(np.float64)
    if len(np.unique(target)) < 2:
        return float(target.mean()) if len(target) else 0.5
    parts = [np.frombuffer(x, np.float32).reshape(-1, KINDS + 3) for x in rows.column("features").to_pylist()]
    return fit(np.concatenate(parts), np.concatenate([[0], np.cumsum([len(x) for x in parts])]), target)


def score_quality(docs: DataFrame, model: PassageModel | float) -> DataFrame:
    """``doc_id, score``: probability that a document is good, from its whole text alone.

    One row per input row, repeated ones too; a null or blank text counts as one
    empty passage. Other columns do not matter.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                scores = np.full(part.num_rows, model) if isinstance(model, float) else model.score(*passages(part.column(1)))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores.astype(np.float64))], ["doc_id", "score"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(score, "doc_id long, score double"))


def accepted_documents(docs: DataFrame, model: PassageModel | float, least: float = ACCEPTED) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose ``text`` scores at least ``least``."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                scores = np.full(part.num_rows, model) if isinstance(model, float) else model.score(*passages(part.column("text")))
                yield part.filter(pa.array(scores >= least))

    return docs.mapInArrow(keep, docs.schema)
