"""The best documents for each query, exact, without scoring every document.

Only words that some query asks for are indexed. Tasks index their documents in groups. Each
word has a list of the documents that hold it; long lists are cut into blocks of similar
documents. A block stores the highest weight of each word over its documents. For a query, the
sum of these is as high as any score in the block can be, so a block is skipped only if that
sum is below the query's lowest kept score.

A query goes through its words from the rarest on. A document was dealt with at the first of
these words that it holds, so a word's blocks store only the words that come after it.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costsieve.llm.frames import fold_rows, land, map_rows, text_rows

# A-Z as a-z; every other ASCII character but letters and digits as a space.
TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
# Queries are sent to the tasks in parts of about this many characters.
QUERY_CHARS = 4 << 20
# Queries searched together ask for up to WORDS different words; a group of documents has up to CELLS weights.
WORDS, CELLS = 4096, 4 << 20
BLOCK = 32
SKETCH = 16


def terms(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(TERM_BYTES).split()


@dataclass
class QueryGroup:
    """``words`` are numbers of words; ``queries`` holds (query, columns in ``words`` rising, how often each)."""

    words: np.ndarray
    queries: list[tuple[int, np.ndarray, np.ndarray]]
    later: list[np.ndarray]  # for each column, those from it on that a query with it asks for


def group_queries(queries: list[dict[int, int]]) -> list[QueryGroup]:
    """``queries`` maps words, numbered from the rarest, to how often a query has them."""
    groups, members, words = [], [], set()
    for k, query in enumerate([*queries, None]):
        if members and (query is None or len(words | query.keys()) > WORDS):
            order = np.array(sorted(words))
            later: list[set[int]] = [set() for _ in order]
            found = []
            for number in members:
                asked = sorted(queries[number].items())
                columns = np.searchsorted(order, [w for w, _ in asked])
                for i, c in enumerate(columns.tolist()):
                    later[c].update(columns[i:].tolist())
                found.append((number, columns, np.array([n for _, n in asked], float)))
            groups.append(QueryGroup(order, found, [np.array(sorted(x)) for x in later]))
            members, words = [], set()
        if query:
            members.append(k)
            words |= query.keys()
    return groups


class BlockedLists:
    """Posting lists over the rows of ``weights`` (documents by words), cut into blocks when first asked for."""

    def __init__(self, weights: np.ndarray, later: list[np.ndarray]):
        self.weights, self.later, self.lists = weights, later, {}
        sketch = weights @ np.random.default_rng(3).choice([-1.0, 1.0], (weights.shape[1], SKETCH))
        self.sketch = sketch / np.maximum(np.linalg.norm(sketch, axis=1, keepdims=True), 1)

    def blocks(self, word: int) -> tuple[list[np.ndarray], np.ndarray]:
        """The documents of each block, and its highest weight of every later word."""
        if word not in self.lists:
            docs = np.flatnonzero(self.weights[:, word])
            parts = [docs] if len(docs) else []
            if len(docs) > BLOCK:
                heads = self.sketch[docs[::BLOCK]]
                nearest = (self.sketch[docs] @ heads.T).argmax(axis=1)
                order = np.argsort(nearest, kind="stable")
                parts = np.split(docs[order], np.flatnonzero(np.diff(nearest[order])) + 1)
            columns = self.later[word]
            highest = np.array([self.weights[np.ix_(part, columns)].max(axis=0) for part in parts]).reshape(-1, len(columns))
            self.lists[word] = parts, highest
        return self.lists[word]


class Search:
    """The ``top`` best (score, id) of each query over all documents added."""

    def __init__(self, groups: list[QueryGroup], queries: int, top: int):
        self.groups, self.top = groups, top
        self.best: list[list[tuple]] = [[] for _ in range(queries)]

    def add(self, ids: list, words: list[np.ndarray], weights: list[np.ndarray]) -> None:
        if not ids:
            return
        row, word, weight = np.repeat(np.arange(len(ids)), [len(w) for w in words]), np.concatenate(words), np.concatenate(weights)
        for group in self.groups:
            column = np.minimum(np.searchsorted(group.words, word), len(group.words) - 1)
            asked = group.words[column] == word
            step = max(1, CELLS // len(group.words))
            for start in range(0, len(ids), step):
                here = asked & (row >= start) & (row < start + step)
                dense = np.zeros((min(step, len(ids) - start), len(group.words)))
                dense[row[here] - start, column[here]] = weight[here]
                self._search(group, dense, ids[start:start + step])

    def _search(self, group: QueryGroup, weights: np.ndarray, ids: list) -> None:
        lists, highest = BlockedLists(weights, group.later), weights.max(axis=0)
        for query, columns, times in group.queries:
            best = self.best[query]
            least = best[-1][0] if len(best) == self.top else 1
            done = np.zeros(len(ids), bool)
            reach = np.cumsum((highest[columns] * times)[::-1])[::-1]
            for k, word in enumerate(columns.tolist()):
                if reach[k] < least:
                    break
                parts, maxima = lists.blocks(word)
                bounds = maxima[:, np.searchsorted(group.later[word], columns[k:])] @ times[k:]
                for part in np.flatnonzero(bounds >= least).tolist():
                    docs = parts[part][~done[parts[part]]]
                    done[docs] = True
                    scores = weights[np.ix_(docs, columns)] @ times
                    good = scores >= least
                    if good.any():
                        best += zip(scores[good].astype(int).tolist(), [ids[d] for d in docs[good].tolist()], strict=True)
                        best.sort(key=lambda x: (-x[0], x[1] is not None, x[1]))
                        del best[self.top:]
                        least = best[-1][0] if len(best) == self.top else 1


def _rank(docs: DataFrame, asked: list[list[bytes]], top: int) -> DataFrame:
    """``query`` (number in ``asked``), ``rank``, ``id`` and ``score``."""
    vocabulary = {w: k for k, w in enumerate(sorted({w for query in asked for w in query}))}

    def count(batch: pa.RecordBatch) -> Iterator[tuple]:
        for key, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist(), strict=True):
            if found := terms(text):
                words, times = np.unique(np.array([vocabulary[w] for w in found if w in vocabulary], np.int32), return_counts=True)
                yield key, len(found), words.tobytes(), times.astype(np.int32).tobytes()

    counted = land(map_rows(docs, count, "id, n bigint, words binary, times binary"), "word-counts")
    documents, length = counted.agg(F.count("*"), F.sum("n")).first()

    def tally(state: np.ndarray, batch: pa.RecordBatch) -> None:
        state += np.bincount(np.frombuffer(b"".join(batch.column("words").to_pylist()), np.int32), minlength=len(state))

    size = len(vocabulary)
    holding = np.zeros(size, np.int64)
    parts = fold_rows(counted, lambda: np.zeros(size, np.int64), tally,
                      lambda state: ((k, n) for k, n in enumerate(state.tolist()) if n), "word int, n bigint")
    for r in parts.groupBy("word").agg(F.sum("n").alias("n")).collect():  # a row for each word of the queries
        holding[r.word] = r.n
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    rarest = np.lexsort((np.arange(size), -weight))
    number = np.argsort(rarest)
    groups = group_queries([{int(number[vocabulary[w]]): n for w, n in Counter(query).items()} for query in asked])

    def add(state: Search, batch: pa.RecordBatch) -> None:
        ids, words, weights = batch.column("id").to_pylist(), [], []
        for n, held, times in zip(*(batch.column(c).to_pylist() for c in ("n", "words", "times")), strict=True):
            held, tf = np.frombuffer(held, np.int32), np.frombuffer(times, np.int32).astype(np.int64)
            spread = 25 + 75 * n * documents // length
            words.append(number[held])
            weights.append(weight[held] * (1_000_000_000 * tf // (1000 * tf + 8 * spread)))
        state.add(ids, words, weights)

    def report(state: Search) -> Iterator[tuple]:
        return ((query, key, score) for query, best in enumerate(state.best) for score, key in best)

    kind = docs.schema["id"].dataType.simpleString()
    found = fold_rows(counted, lambda: Search(groups, len(asked), top), add, report, f"query int, id {kind}, score bigint")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= top)


def rank_documents(docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   query_id_col: str = "item_id", query_text_col: str = "text", top: int = 10) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id`` and ``score`` of the ``top`` documents for each query.

    A word weighs more the fewer documents hold it, counts less for each repeat, and less in long
    documents. Documents without a word of the query are not listed; equal scores are in the order
    of the ids, nulls first. Null and empty texts hold no word, repeated documents are listed again,
    and queries that share an id are searched each by itself. Other columns are ignored.
    """
    rows, asked = text_rows(docs, id_col, text_col), text_rows(queries, query_id_col, query_text_col)
    chars = asked.agg(F.sum(F.char_length("text"))).first()[0] or 0
    parts, results = 1 + chars // QUERY_CHARS, []
    for part in range(parts):
        some = asked.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).collect()
        names = docs.sparkSession.createDataFrame([(k, r.id) for k, r in enumerate(some)], f"query int, query_id {asked.schema['id'].dataType.simpleString()}")
        found = _rank(rows, [terms(r.text) for r in some], top)
        results.append(land(found.join(F.broadcast(names), "query").select("query_id", "rank", "id", "score"), "ranked"))
    for more in results[1:]:
        results[0] = results[0].unionByName(more)
    return results[0]
