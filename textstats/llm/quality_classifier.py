"""A factorisation machine that scores the quality of a text.

Features are the hashed words of a text and statistics of its structure. Their
pairwise interactions are products of low-rank vectors, and the sum over all
pairs is half of (square of the sum - sum of the squares), linear in the number
of features.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textstats.llm.scratch import Scratch
from textstats.llm.wordhash import as_bytes, hash_words, slices

WORD_FEATURES = 1 << 16
RANK = 8
#: Structure statistics are shares in so many steps, each step a feature.
STEPS = 16
_CLASSES = {
    "symbols": b"#*$%&|<>^~_=+@\\{}[]", "marks": b"!?", "stops": b".,;:", "capitals": bytes(range(65, 91)),
    "digits": bytes(range(48, 58)), "lines": b"\n",
}
STATISTICS = (*_CLASSES, "words", "word_length", "different_words", "most_frequent_word")
FEATURES = WORD_FEATURES + STEPS * len(STATISTICS)


def text_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parallel arrays of text number, feature and value, ordered by text."""
    words, bounds = hash_words(texts, lower=True)
    n = np.diff(bounds)
    owner = np.repeat(np.arange(len(texts)), n)
    key, count = np.unique(owner * WORD_FEATURES + (words % np.uint64(WORD_FEATURES)).astype(np.int64), return_counts=True)
    owner, feature, value = key // WORD_FEATURES, key % WORD_FEATURES, np.sqrt(count)
    norm = np.sqrt(np.bincount(owner, value**2, len(texts)))
    value = value / norm[owner]

    size = np.array([len(t) for t in texts])
    letters = np.maximum(1, size)
    seen = np.array([np.bincount(np.frombuffer(t, np.uint8), minlength=256) for t in texts]).reshape(len(texts), 256)
    shares = [np.sqrt(seen[:, list(c)].sum(1) / letters) for c in _CLASSES.values()]
    most = np.zeros(len(texts))
    np.maximum.at(most, owner, count)
    some = np.maximum(1, n)
    shares += [np.log2(n + 1) / 16, letters / some / 16, np.bincount(owner, minlength=len(texts)) / some, most / some]
    step = np.minimum(STEPS - 1, (np.array(shares) * STEPS).astype(np.int64))
    place = WORD_FEATURES + np.arange(len(STATISTICS))[:, None] * STEPS + step
    owner = np.concatenate([owner, np.tile(np.arange(len(texts)), len(STATISTICS))])
    order = np.argsort(owner, kind="stable")
    values = np.concatenate([value, np.full(place.size, 0.5)])
    return owner[order], np.concatenate([feature, place.ravel()])[order], values[order].astype(np.float32)


class FactorisationMachine:
    """Logistic factorisation machine, fitted by AdaGrad on mini-batches."""

    def __init__(self, seed: int = 0):
        self.bias = np.zeros(1, np.float32)
        self.weight = np.zeros(FEATURES, np.float32)
        self.factor = np.random.default_rng(seed).normal(0, 0.05, (FEATURES, RANK)).astype(np.float32)

    def _sums(self, owner: np.ndarray, feature: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # Every text has its statistics, so none is without features.
        start = np.flatnonzero(np.diff(owner, prepend=-1))
        part = self.factor[feature] * value[:, None]
        total = np.add.reduceat(part, start)
        pairs = (total**2 - np.add.reduceat(part**2, start)).sum(1) / 2
        return self.bias[0] + np.add.reduceat(self.weight[feature] * value, start) + pairs, part, total

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Chance of the positive label for each text."""
        if not texts:
            return np.zeros(0)
        return 1 / (1 + np.exp(-self._sums(*text_features(texts))[0].astype(np.float64)))

    def fit(self, features: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, rounds: int = 6, batch: int = 256, rate: float = 0.1, decay: float = 1e-5) -> None:
        """``features`` has the numbers and values of each text's features."""
        rng = np.random.default_rng(1)
        order = rng.permutation(len(features))
        data = []
        for part in (order[i : i + batch] for i in range(0, len(order), batch)):
            owner = np.repeat(np.arange(len(part)), [len(features[i][0]) for i in part])
            data.append(((owner, *(np.concatenate([features[i][k] for i in part]) for k in (0, 1))), labels[part]))
        speed = [np.full_like(a, 1e-6) for a in (self.bias, self.weight, self.factor)]
        for _ in range(rounds):
            for k in rng.permutation(len(data)):
                (owner, feature, value), y = data[k]
                score, part, total = self._sums(owner, feature, value)
                error = ((1 / (1 + np.exp(-score)) - y) / len(y)).astype(np.float32)
                by_value = error[owner] * value
                used, at = np.unique(feature, return_inverse=True)
                slope = np.bincount(at, by_value, len(used))
                pull = by_value[:, None] * (total[owner] - part)
                slopes = np.stack([np.bincount(at, pull[:, f], len(used)) for f in range(RANK)], 1)
                for array, rows, g, s in (
                    (self.bias, slice(None), error.sum(keepdims=True), speed[0]),
                    (self.weight, used, slope + decay * self.weight[used], speed[1]),
                    (self.factor, used, slopes + decay * self.factor[used], speed[2]),
                ):
                    s[rows] += g**2
                    array[rows] -= rate * g / np.sqrt(s[rows])

    def dump(self) -> bytes:
        np.savez(out := io.BytesIO(), bias=self.bias, weight=self.weight, factor=self.factor)
        return out.getvalue()

    @classmethod
    def load(cls, data: bytes) -> FactorisationMachine:
        model, arrays = cls(), np.load(io.BytesIO(data))
        model.bias, model.weight, model.factor = arrays["bias"], arrays["weight"], arrays["factor"]
        return model


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 2 << 20):
        owner, feature, value = text_features(as_bytes(batch.column(2)))
        bounds = pa.array(np.searchsorted(owner, np.arange(batch.num_rows + 1)), pa.int32())
        lists = [pa.ListArray.from_arrays(bounds, pa.array(a)) for a in (feature.astype(np.int32), value)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *lists], ["doc_id", "label", "feature", "value"])


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    features, labels = [], []
    for batch in batches:
        labels.append(batch.column(1).to_numpy())
        features += [(batch.column(2)[i].values.to_numpy(), batch.column(3)[i].values.to_numpy()) for i in range(batch.num_rows)]
    model = FactorisationMachine()
    if features:
        model.fit(features, np.concatenate(labels).astype(np.float32))
    yield pa.RecordBatch.from_arrays([pa.array([model.dump()], pa.binary())], ["model"])


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> bytes:
    """Fit on the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, label 0 or 1) knows, and return the model.

    At most ``sample_rows`` labels are used, those with the lowest hash of
    their doc_id, chosen before any text is read. Texts are turned into
    features where they lie; one task receives the features and fits. Without
    labelled texts the model scores 0.5.
    """
    scratch = Scratch(docs.sparkSession, "quality-model")
    chosen = labels.select("doc_id", F.col("label").cast("int")).where("label is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")
    found = texts.select("doc_id", "label", "text").mapInArrow(_features, "doc_id long, label int, feature array<int>, value array<float>")
    found = scratch.save(found, "features")
    fitted = found.coalesce(1).sortWithinPartitions("doc_id", "label").mapInArrow(_fit, "model binary").first()
    return bytes(fitted[0]) if fitted else FactorisationMachine().dump()


def score_quality(docs: DataFrame, model: bytes) -> DataFrame:
    """doc_id and score (0 to 1) of every row of ``docs``; null text counts as empty, which has a score too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = FactorisationMachine.load(model)
        for batch in slices(batches, 2 << 20):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(machine.scores(as_bytes(batch.column(1))), pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, "doc_id long, score double")
