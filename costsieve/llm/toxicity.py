"""Toxic passages, found as maximum-scoring segments of word log-odds.

Words are scored by how many more of the labelled toxic texts than of the clean ones
hold them, with a Dirichlet prior in proportion to the whole corpus's counts. One linear scan finds every maximal segment of a text whose words add up to
a positive score. How high the best segment of a clean text gets follows an extreme-value
distribution; a text's score weighs how many clean texts would reach as high.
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

# Every word costs a segment this much, so that chance finds don't join up over long stretches.
WORD_COST = 0.05
PRIOR_TEXTS = 10.0
# A word must be in this many labelled texts to be scored, which bounds the table.
LEAST_TEXTS = 4
DEVIATIONS = 3.0
# Slight differences in common words say nothing of a passage, however sure they are.
LEAST_ODDS = 2.0
# How many clean texts may reach a score, for it to count even odds.
EVEN_ODDS = 0.01


@dataclass
class Model:
    """Scored words (rising hashes), and the clean texts' best segments: location and scale."""

    words: np.ndarray
    scores: np.ndarray
    location: float = 0.0
    scale: float = 1.0

    def score(self, best: float, length: int) -> float:
        """0 to 1; a text of n words has n chances to reach a score."""
        if best <= 0:
            return 0.0
        expected = np.exp(-np.clip((best - self.location) / self.scale, -50, 50)) * max(length, 1)
        return float(EVEN_ODDS / (EVEN_ODDS + expected))


def segments(places: np.ndarray, scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal positive segments (first word, end, score), where the words at ``places`` (rising)
    have ``scores`` and every word costs WORD_COST. Linear time: each segment links to the last one
    before it that starts from a lower sum, so the search back never passes a segment twice."""
    found: list[tuple[int, int, float, float, int]] = []  # first, end, sum before, sum after, link
    total, at = 0.0, 0
    for place, gain in zip(places.tolist(), scores.tolist(), strict=True):
        low = total - WORD_COST * (place - at)
        total, at, first = low + gain - WORD_COST, place + 1, place
        if total <= low:
            continue
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= low:
                k = found[k][4]
            if k < 0 or found[k][3] >= total:
                break
            first, low = found[k][0], found[k][2]
            del found[k:]
        found.append((first, at, low, total, k))
    return [(first, end, high - low) for first, end, low, high, _ in found]


def word_scores(toxic: np.ndarray, clean: np.ndarray, corpus: np.ndarray, texts: tuple[int, int, int]) -> np.ndarray:
    """Log-odds of each word between toxic and clean texts, from the numbers of texts that hold it.
    The Dirichlet prior is half a text and PRIOR_TEXTS texts with the whole corpus's shares. Words
    whose log-odds are under LEAST_ODDS or DEVIATIONS standard errors score 0."""
    prior = 0.5 + PRIOR_TEXTS * corpus / max(texts[2], 1)
    a, b = toxic + prior, clean + prior
    odds = np.log(a / (texts[0] + PRIOR_TEXTS)) - np.log(b / (texts[1] + PRIOR_TEXTS))
    return np.where(odds > np.maximum(LEAST_ODDS, DEVIATIONS * np.sqrt(1 / a + 1 / b)), odds, 0)


def count_texts(rows: DataFrame, known: np.ndarray | None = None) -> DataFrame:
    """Numbers of ``toxic`` and of other (``clean``) texts that hold each ``word`` (a signed hash), over
    rows with ``text`` and ``toxic``. With ``known`` (rising), only of those words. Word 0: all texts."""
    def add(state: dict, batch: pa.RecordBatch) -> None:
        texts, toxic = batch.column("text").to_pylist(), np.array(batch.column("toxic").to_pylist())
        for part in groups(texts):
            words = hash_words(texts[part])
            own, text = words.hashes.view(np.int64), words.text
            if known is not None:
                held = known[np.minimum(np.searchsorted(known, own), len(known) - 1)] == own if len(known) else own != own
                own, text = own[held], text[held]
            order = np.lexsort((own, text))
            own, text = own[order], text[order]
            first = np.append(True, (own[1:] != own[:-1]) | (text[1:] != text[:-1]))[:len(own)]
            own, kinds = own[first], toxic[part][text[first]]
            for kind in (0, 1):
                state[0, kind] = state.get((0, kind), 0) + int((toxic[part] == kind).sum())
                for word, n in zip(*(x.tolist() for x in np.unique(own[kinds == kind], return_counts=True)), strict=True):
                    state[word, kind] = state.get((word, kind), 0) + n

    def report(state: dict) -> Iterator[tuple]:
        return ((word, kind, n) for (word, kind), n in state.items())

    return fold_rows(rows, dict, add, report, "word bigint, toxic int, n bigint").groupBy("word").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("toxic"),
        F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("clean"))


def find_passages(texts: list[str], model: Model) -> Iterator[tuple[int, list[tuple[int, int, float]]]]:
    """Number of words and toxic segments of each text."""
    for part in groups(texts):
        words = hash_words(texts[part])
        own = words.hashes.view(np.int64)
        at = np.minimum(np.searchsorted(model.words, own), max(len(model.words) - 1, 0))
        hits = np.flatnonzero(model.words[at] == own) if len(model.words) else np.zeros(0, np.int64)
        bounds = np.searchsorted(hits, words.bounds)
        for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            first = int(words.bounds[k])
            yield int(words.bounds[k + 1]) - first, segments(hits[a:b] - first, model.scores[at[hits[a:b]]]) if b > a else []


def fit_model(rows: DataFrame, labelled: DataFrame) -> Model:
    """``rows`` is the corpus (``text``); ``labelled`` has ``text`` and ``toxic`` (0 or 1)."""
    labelled = land(labelled, "labelled")
    counts = count_texts(labelled).where(f"word = 0 or toxic + clean >= {LEAST_TEXTS}").collect()
    totals = next(((r.toxic, r.clean) for r in counts if r.word == 0), (0, 0))
    words, toxic, clean = np.array(sorted((r.word, r.toxic, r.clean) for r in counts if r.word), np.int64).reshape(-1, 3).T
    if not totals[0] or not totals[1]:
        return Model(np.zeros(0, np.int64), np.zeros(0))
    corpus = {r.word: r.clean for r in count_texts(rows.withColumn("toxic", F.lit(0)), words).collect()}
    shares = np.array([corpus.get(w, 0) for w in words.tolist()], float)
    scores = word_scores(toxic, clean, shares, (*totals, corpus.get(0, 0)))
    model = Model(words[scores > 0], scores[scores > 0])

    def best(batch: pa.RecordBatch) -> Iterator[tuple]:
        for n, found in find_passages(batch.column("text").to_pylist(), model):
            yield max((s for *_, s in found), default=0.0) - np.log(max(n, 1)),

    clean_rows = map_rows(labelled.where("toxic = 0"), best, "excess double")
    fit = clean_rows.agg(F.avg("excess"), F.stddev_pop("excess")).first()
    # Moments of the Gumbel distribution; location is for one word, and scale at least 1 nat.
    model.scale = max(1.0, (fit[1] or 0.0) * 6 ** 0.5 / np.pi)
    model.location = (fit[0] or 0.0) - 0.5772 * model.scale
    return model


def score_toxicity(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id", text_col: str = "text",
                   most_labels: int = 20_000) -> DataFrame:
    """``id``, ``score`` and ``passages`` (first word, end, score) of every row, repeated rows too.
    At most ``most_labels`` rows of ``labels``, in hash order, are learnt from; missing labels are
    left out. Null and empty texts score 0, as does every text when one of the classes has no
    labelled text. Other columns are ignored."""
    rows = text_rows(docs, id_col, text_col)
    known = labels.select(labels[id_col].alias("id"), labels[label_col].cast("int").alias("toxic")).dropna()
    known = known.where("toxic in (0, 1)").orderBy(F.xxhash64("id"), "id", "toxic").limit(most_labels)
    model = fit_model(rows, rows.join(F.broadcast(known), "id").select("text", "toxic"))

    def score(batch: pa.RecordBatch) -> Iterator[tuple]:
        found = find_passages(batch.column("text").to_pylist(), model)
        for key, (n, own) in zip(batch.column("id").to_pylist(), found, strict=True):
            yield (key, model.score(max((s for *_, s in own), default=0.0), n),
                   [{"first_word": a, "end": b, "score": s} for a, b, s in own])

    return map_rows(rows, score, "id, score double, passages array<struct<first_word: bigint, end: bigint, score: double>>")
