"""BPE encoding and decoding with a compiled lexicon of the corpus's frequent words.

Word counts of the whole corpus choose the lexicon. Its words are compiled into a
minimal acyclic transducer: states with equal continuations are shared, and the
numbers on a word's path add up to its entry in a table of ids. The automaton is
one flat file that workers map into memory, so workers of a machine share one
copy. Words outside the lexicon are merged exactly; ids never depend on which
words the lexicon holds.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costsieve.llm.frames import map_rows, ship_file, text_rows
from costsieve.llm.wordpieces import merger

# Letters, then closing punctuation: such a chunk has the ids of its two parts.
PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]*)([!-&(-/:-@\\[-`{-~]*)")
# Chunks that white space separates for Python but not for the vocabulary's rule.
ODD_SPACE = re.compile("[\x1c-\x1f]|<\\|")
MEMO_LIMIT = 400_000


def compile_lexicon(entries: dict[str, bytes]) -> bytes:
    """Minimal acyclic transducer from words to packed ids, as one flat file of 32-bit integers:
    counts of arcs, states and entries, then arc keys (state * 256 + byte, rising), arc targets,
    arc numbers, final states, entry starts, and all ids."""
    words = sorted((w.encode(), ids) for w, ids in entries.items())
    known: dict[tuple, int] = {}
    states: list[tuple[bool, tuple]] = []
    path: list[list] = [[False, []]]  # per open state: final?, arcs of (byte, state)

    def close(depth: int) -> None:
        while len(path) > depth:
            final, arcs = path.pop()
            key = (final, tuple(arcs))
            if key not in known:
                known[key] = len(states)
                states.append(key)
            if path:
                path[-1][1][-1] = (path[-1][1][-1][0], known[key])

    before = b""
    for word, _ in words:
        same = next((k for k, (x, y) in enumerate(zip(before, word)) if x != y), min(len(before), len(word)))
        close(same + 1)
        for byte in word[same:]:
            path[-1][1].append((byte, -1))
            path.append([False, []])
        path[-1][0] = True
        before = word
    close(0)
    reach = np.zeros(len(states), np.int64)
    arcs = []
    for state, (final, outgoing) in enumerate(states):  # targets come before their sources
        reach[state] = final
        for byte, target in outgoing:
            arcs.append((state * 256 + byte, target, reach[state]))
            reach[state] += reach[target]
    keys, targets, numbers = np.array(arcs, np.int64).reshape(-1, 3).T
    ids = [np.frombuffer(x, "<u4") for _, x in words]
    starts = np.cumsum([0, *map(len, ids)])
    parts = [[len(keys), len(states), len(words)], keys, targets, numbers, [final for final, _ in states], starts, *ids]
    return np.concatenate([np.asarray(p, "<u4") for p in parts]).tobytes()


class Lexicon:
    """Looks words up in a compiled lexicon, all at once, byte by byte."""

    def __init__(self, path: str):
        data = np.memmap(path, "<u4", "r")
        arcs, states, entries = map(int, data[:3])
        self.keys, self.targets, self.numbers, self.final, self.starts, self.ids = np.split(
            data[3:], np.cumsum([arcs, arcs, arcs, states, entries + 1]))
        self.root = states - 1

    def lookup(self, words: list[str]) -> list[bytes | None]:
        found: list[bytes | None] = [None] * len(words)
        if not len(self.keys) or not words:
            return found
        data = "".join(words).encode()
        size = np.fromiter((len(w.encode()) for w in words), np.int64, len(words))
        at = np.cumsum(size) - size
        text, live = np.frombuffer(data, np.uint8), np.flatnonzero(size)
        state, entry = np.full(len(words), self.root), np.zeros(len(words), np.int64)
        for k in range(int(size.max())):
            key = state[live] * 256 + text[at[live] + k]
            arc = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            hit = self.keys[arc] == key
            live, arc = live[hit], arc[hit]
            state[live] = self.targets[arc]
            entry[live] += self.numbers[arc]
            done = size[live] == k + 1
            for i in live[done & (self.final[state[live]] == 1)].tolist():
                found[i] = self.ids[self.starts[entry[i]]:self.starts[entry[i] + 1]].tobytes()
            live = live[~done]
            if not len(live):
                break
        return found


class LexiconEncoder:
    """Ids of whole texts, put together from white-space-delimited chunks: the vocabulary's
    splitting rule never crosses white space. A memo keeps the chunks met lately."""

    def __init__(self, vocabulary: str, lexicon: str):
        self.merger = merger(vocabulary)
        self.lexicon = Lexicon(SparkFiles.get(lexicon))
        self.chunks: dict[str, bytes] = {}

    def learn(self, chunks: Iterable[str]) -> None:
        plain, words = [], {""}
        for chunk in chunks:
            if chunk in self.chunks:
                continue
            if m := PLAIN.fullmatch(chunk):
                plain.append((chunk, letters := m[1].lower(), m[2]))
                words.update((letters, m[2]))
            else:
                self.chunks[chunk] = self.merger.encode(chunk)
        new = list(words)
        ids = dict(zip(new, self.lexicon.lookup(new), strict=True)) | {"": b""}
        unseen = [w for w in new if ids[w] is None]
        ids.update(zip(unseen, self.merger.encode_words(unseen), strict=True))
        self.chunks.update((chunk, ids[letters] + ids[marks]) for chunk, letters, marks in plain)

    def encode_all(self, texts: list[str]) -> Iterator[bytes]:
        if len(self.chunks) > MEMO_LIMIT:
            self.chunks.clear()
        new: set[str] = set()
        for text in texts:
            new.update(text.split())
        self.learn(new)
        for text in texts:
            yield (self.merger.encode(text) if ODD_SPACE.search(text)
                   else b"".join(map(self.chunks.__getitem__, text.split())))


@lru_cache(maxsize=1)
def lexicon_encoder(vocabulary: str, lexicon: str) -> LexiconEncoder:
    """One per worker process, so that later tasks find the memo filled."""
    return LexiconEncoder(vocabulary, lexicon)


def frequent_words(rows: DataFrame, size: int, least_share: float = 2e-6) -> list[str]:
    """The corpus's ``size`` most frequent lower-case words. Each Arrow batch reports the words that
    make up at least ``least_share`` of its own, so counts are short by that share at most."""
    def count(batch: pa.RecordBatch) -> Iterator[tuple]:
        counts: Counter[str] = Counter()
        for text in batch.column("text").to_pylist():
            counts.update(text.split())
        least, words = max(2, least_share * counts.total()), Counter()
        for chunk, n in counts.items():
            if n >= 2 and (m := PLAIN.fullmatch(chunk)):
                words[m[1].lower()] += n
        return ((w, n) for w, n in words.items() if w and n >= least)

    counts = map_rows(rows, count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return [r.word for r in counts.orderBy(F.desc("n"), "word").limit(size).collect()]


def encode_texts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                 lexicon_words: int = 50_000) -> DataFrame:
    """``id``, ``ids`` (binary: little-endian unsigned 32-bit integers) and ``decoded`` (the text
    those ids decode to) of every row, repeated rows too. Null and empty texts have no ids and
    decode to an empty text; other columns of ``docs`` are ignored."""
    rows = text_rows(docs, id_col, text_col)
    words = frequent_words(rows, lexicon_words)
    data = compile_lexicon(dict(zip(words, merger(vocabulary).encode_words(words), strict=True)))
    name = ship_file(docs.sparkSession, "lexicon", data)

    def encode(batch: pa.RecordBatch) -> Iterator[tuple]:
        tool = lexicon_encoder(vocabulary, name)
        texts = batch.column("text").to_pylist()
        for key, ids in zip(batch.column("id").to_pylist(), tool.encode_all(texts), strict=True):
            yield key, ids, tool.merger.decode(ids)

    return map_rows(rows, encode, "id, ids binary, decoded string")
