"""Language identification by rank-order n-gram profiles.

A language's profile is its most frequent letter n-grams in order, counted over all
texts labelled with it. A text is given the language whose profile puts the text's own
most frequent n-grams least far out of place.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costsieve.llm.frames import fold_rows, map_rows, text_rows
from costsieve.llm.words import groups, pieces

PROFILE = 300
LONGEST = 3
UNDETERMINED = "und"
# An n-gram rarer than this share of a language's n-grams can't be among its first few hundred;
# it also bounds what reaches the driver: 1 / LEAST_SHARE rows a language.
LEAST_SHARE = 5e-5


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def ngrams(text: str) -> np.ndarray:
    """Code points of every run of 1 to LONGEST letters or word ends, packed 21 bits each."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    points = np.append(np.insert(np.where(_letters()[points], points, 0), 0, 0), 0)
    points = points[(points > 0) | (np.append(points[1:], 1) > 0)]  # one gap between words
    found, packed = [points[points > 0]], points
    for _ in range(LONGEST - 1):
        packed = (packed[:-1] << 21) | points[len(points) - len(packed) + 1:]
        found.append(packed)
    return np.concatenate(found)


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams and how often each occurs. Long texts are counted in pieces."""
    parts = [np.unique(ngrams(piece), return_counts=True) for piece in pieces(text)]
    if len(parts) == 1:
        return parts[0]
    grams, place = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    return grams, np.bincount(place, np.concatenate([p[1] for p in parts])).astype(np.int64)


def ranked(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The PROFILE most frequent n-grams, in order; ties by n-gram."""
    return grams[np.lexsort((grams, -counts))[:PROFILE]]


def language_profiles(rows: DataFrame) -> dict[str, np.ndarray]:
    """Profiles of every value of ``lang`` over ``rows`` (``text``, ``lang``)."""
    def add(state: dict, batch: pa.RecordBatch) -> None:
        texts, langs = batch.column("text").to_pylist(), batch.column("lang").to_pylist()
        for part in groups(texts):
            by_lang: dict[str, list[str]] = {}
            for text, lang in zip(texts[part], langs[part], strict=True):
                by_lang.setdefault(lang, []).append(text)
            for lang, own in by_lang.items():
                for gram, n in zip(*(x.tolist() for x in count_ngrams("\n".join(own)))):
                    state[lang, gram] = state.get((lang, gram), 0) + n

    def report(state: dict) -> Iterator[tuple]:
        return ((lang, gram, n) for (lang, gram), n in state.items())

    counts = fold_rows(rows, dict, add, report, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(
        F.sum("n").alias("n"))
    totals = {r.lang: r.n for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    found: dict[str, list[tuple[int, int]]] = {lang: [] for lang in totals}
    if totals:
        least = F.create_map(*(F.lit(x) for lang, n in totals.items() for x in (lang, LEAST_SHARE * n)))
        for r in counts.where(F.col("n") >= least[F.col("lang")]).collect():
            found[r.lang].append((r.gram, r.n))
    return {lang: ranked(*np.array(found[lang], np.int64).reshape(-1, 2).T) for lang in sorted(found)}


def identify_languages(docs: DataFrame, profiles: dict[str, np.ndarray], id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``id``, ``lang_pred``, ``score`` (0 to 1: how much nearer the language is than the next) and
    ``distance`` (0 to 1: mean displacement) of every row. Null texts and texts without a letter are
    undetermined, score 0, as is everything when there are no profiles; equal distances go to the
    language that sorts first; other columns are ignored."""
    langs = list(profiles)
    known = np.unique(np.concatenate([*profiles.values(), [np.iinfo(np.int64).max]]))
    places = np.full((len(known), len(langs)), PROFILE, np.int32)
    for k, lang in enumerate(langs):
        places[np.searchsorted(known, profiles[lang]), k] = np.arange(len(profiles[lang]))

    def predict(text: str) -> tuple:
        grams, counts = count_ngrams(text)
        if not len(grams) or not langs:
            return UNDETERMINED, 0.0, 1.0
        own = ranked(grams, counts)
        at = np.searchsorted(known, own)
        held = known[at] == own
        away = np.where(held[:, None], np.abs(places[at] - np.arange(len(own))[:, None]), PROFILE)
        distance = np.minimum(away, PROFILE).mean(0) / PROFILE
        order = np.argsort(distance, kind="stable")
        best = float(distance[order[0]])
        rest = float(distance[order[1]]) if len(langs) > 1 else 1.0
        return langs[order[0]], min(1.0, (rest - best) / rest) if rest else 0.0, best

    def score(batch: pa.RecordBatch) -> Iterator[tuple]:
        for key, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist(), strict=True):
            yield key, *predict(text)

    return map_rows(text_rows(docs, id_col, text_col), score, "id, lang_pred string, score double, distance double")
