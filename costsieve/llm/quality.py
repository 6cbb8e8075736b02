"""Text quality from random-indexing word vectors and a small neural network.

Every word has a fixed sparse random vector; its context vector adds up those of its
neighbours over the whole corpus. A text is described by the mean context vector of
its words, how alike its neighbouring words are, how concentrated its words are, and
its length. A two-layer network learns from labelled texts, and a temperature
fitted on texts it has not seen turns its outputs into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costsieve.llm.frames import fold_rows, land, map_rows, text_rows
from costsieve.llm.words import groups, hash_words

WORD_SLOTS = 4_096
WIDTH = 32
NONZERO = 4
HIDDEN = 32
RANDOM = np.random.default_rng(11)
# Places and signs of each word slot's nonzero components.
PLACES = RANDOM.integers(0, WIDTH, (WORD_SLOTS, NONZERO))
SIGNS = RANDOM.choice([-1.0, 1.0], (WORD_SLOTS, NONZERO))


def word_slots(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Each word's slot and its text. Case and runs of marks make words of their own."""
    words = hash_words(texts, marks=True)
    return (words.hashes % np.uint64(WORD_SLOTS)).astype(np.int64), words.text


def context_vectors(rows: DataFrame) -> np.ndarray:
    """Unit-length context vector of every word slot, over all texts of ``rows``."""
    def add(state: np.ndarray, batch: pa.RecordBatch) -> None:
        texts = batch.column("text").to_pylist()
        for part in groups(texts):
            slots, text = word_slots(texts[part])
            near = np.flatnonzero(text[1:] == text[:-1])
            for word, other in ((slots[near], slots[near + 1]), (slots[near + 1], slots[near])):
                for k in range(NONZERO):
                    state += np.bincount(word * WIDTH + PLACES[other, k], SIGNS[other, k], len(state))

    def report(state: np.ndarray) -> Iterator[tuple]:
        return ((k, row) for k, row in enumerate(state.reshape(-1, WIDTH).tolist()) if any(row))

    parts = fold_rows(rows, lambda: np.zeros(WORD_SLOTS * WIDTH), add, report, "slot int, v array<double>")
    sums = parts.groupBy("slot").agg(*(F.sum(F.col("v")[k]).alias(f"v{k}") for k in range(WIDTH)))
    found = np.zeros((WORD_SLOTS, WIDTH))
    for r in sums.collect():  # at most WORD_SLOTS rows
        found[r[0]] = r[1:]
    return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)


def describe_texts(rows: DataFrame, vectors: np.ndarray) -> DataFrame:
    """``id`` and ``features`` of every row of ``rows``."""
    index = np.zeros((WORD_SLOTS, WIDTH))
    np.add.at(index, (np.arange(WORD_SLOTS)[:, None], PLACES), SIGNS)
    index /= np.maximum(np.linalg.norm(index, axis=1, keepdims=True), 1e-9)
    table = np.hstack([vectors, index]).astype(np.float32)

    def describe(batch: pa.RecordBatch) -> Iterator[tuple]:
        keys, texts = batch.column("id").to_pylist(), batch.column("text").to_pylist()
        for part in groups(texts):
            slots, text = word_slots(texts[part])
            bounds = np.searchsorted(text, np.arange(len(texts[part]) + 1))
            for key, a, b in zip(keys[part], bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                own = slots[a:b]
                pooled = table[own].mean(0) if b > a else np.zeros(2 * WIDTH, np.float32)
                repeated = float((own[1:] == own[:-1]).mean()) if b > a + 1 else 0.0
                focus = float(pooled[WIDTH:] @ pooled[WIDTH:])
                yield key, [*pooled[:WIDTH].tolist(), repeated, focus, float(np.log1p(b - a))]

    return map_rows(rows, describe, "id, features array<float>")


@dataclass
class Network:
    """Two layers; ``predict`` gives the calibrated probability of label 1."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        x = np.clip((features - self.mean) / self.scale, -8, 8)
        return np.maximum(x @ w1 + b1, 0) @ w2 + b2

    def predict(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(features) / self.temperature, -30, 30)))


def train_network(features: np.ndarray, labels: np.ndarray, steps: int = 2500, rate: float = 3e-3) -> Network:
    """Every fifth row is kept out of training to fit the temperature."""
    random = np.random.default_rng(3)
    width = features.shape[1]
    net = Network(features.mean(0), features.std(0) + 1e-6,
                  [random.normal(0, width ** -0.5, (width, HIDDEN)), np.zeros(HIDDEN),
                   random.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)])
    apart = np.arange(len(labels)) % 5 == 4
    x = np.clip((features[~apart] - net.mean) / net.scale, -8, 8)
    y = labels[~apart]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in net.weights]
    for step in range(1, steps + 1):
        own = random.integers(0, len(y), 256)
        w1, b1, w2, b2 = net.weights
        hidden = np.maximum(x[own] @ w1 + b1, 0)
        error = (1 / (1 + np.exp(-np.clip(hidden @ w2 + b2, -30, 30))) - y[own]) / len(own)
        back = np.outer(error, w2) * (hidden > 0)
        for k, slope in enumerate((x[own].T @ back, back.sum(0), hidden.T @ error, error.sum(keepdims=True))):
            first, second = moments[k]
            first += 0.1 * (slope - first)
            second += 0.001 * (slope ** 2 - second)
            net.weights[k] = net.weights[k] - rate * (first / (1 - 0.9 ** step)) / (
                np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    if apart.any():
        logits, truth = net.logits(features[apart]), labels[apart]
        loss = {t: np.logaddexp(0, np.where(truth == 1, -logits, logits) / t).mean() for t in np.geomspace(0.25, 8, 60)}
        net.temperature = float(min(loss, key=loss.get))
    return net


def score_quality(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id", text_col: str = "text",
                  most_labels: int = 20_000) -> DataFrame:
    """``id`` and ``score`` (probability of label 1) of every row of ``docs``, repeated rows too.
    ``labels`` has ``id_col`` and ``label_col``; rows without a label are left out, and at most
    ``most_labels`` rows, in hash order, are learnt from. Null and empty texts are scored like any
    text without words; with no labels or one kind of label, the score is the labels' mean
    (0.5 without any). Other columns are ignored."""
    rows = text_rows(docs, id_col, text_col)
    described = land(describe_texts(rows, context_vectors(rows)), "features")
    known = labels.select(labels[id_col].alias("id"), labels[label_col].cast("double").alias("label")).dropna()
    sample = described.join(known, "id").orderBy(F.xxhash64("id"), "id", "label").limit(most_labels).collect()
    truth = np.array([r.label for r in sample])
    if len(np.unique(truth)) < 2:
        return described.select("id", F.lit(float(truth.mean()) if len(truth) else 0.5).alias("score"))
    net = train_network(np.array([r.features for r in sample], float), truth)

    def predict(batch: pa.RecordBatch) -> Iterator[tuple]:
        features = np.array(batch.column("features").to_pylist(), float)
        return zip(batch.column("id").to_pylist(), net.predict(features).tolist(), strict=True)

    return map_rows(described, predict, "id, score double")
