"""Secrets in texts: known forms by pattern, random strings by token efficiency.

Words, names and addresses cost a vocabulary few tokens for their length; random
strings cost many. Long unbroken strings with few characters per token are reported,
unless they have the form of a public digest or identifier. Words joined to a random
string, as in a path or a long key name, don't hide it: its parts are judged on their own.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from costsieve.llm.frames import map_rows, text_rows

ASSIGN = re.compile("(password|passwd|secret|token|api_?key)[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A)
ASSIGN_HINT = re.compile("password|passwd|secret|token|api_?key", re.I | re.A)
ACCESS = re.compile("AKIA[A-Z0-9]+")
HEX = re.compile("[0-9a-f]{32,}")
LEAST_VALUE, LEAST_ACCESS = 8, 16
KINDS = ("assign", "access", "hex", "random")

# Strings long enough to judge, of the characters keys are written in.
CANDIDATE = re.compile("[A-Za-z0-9+/_=-]{20,}")
# Public by nature: hex digests of the usual lengths, UUIDs and plain numbers.
KNOWN_FORM = re.compile("(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"
                        "|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[0-9+/_=-]+)")
UUID = re.compile("(?<![0-9a-zA-Z])[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}(?![0-9a-zA-Z])")
PART = re.compile("[A-Za-z0-9]+")
# Keys can hold separators, so neighbouring random parts count together; one of them must be this long.
LEAST_STRING, LEAST_PART = 20, 8
SPLIT = "'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+"
FEW_CHARACTERS = 2.0
# A random string that long has more different characters than this; sequences of four letters don't.
FEW_DIFFERENT = 6


@lru_cache(maxsize=1)
def vocabulary(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def characters_per_token(value: str, path: str) -> float:
    return len(value) / len(vocabulary(path).encode_ordinary(value))


def random_spans(value: str, path: str) -> Iterator[tuple[int, int]]:
    """(start, end) of the random strings in a run of key characters: all of it, or else its
    stretches of random parts, which words and public forms end."""
    if KNOWN_FORM.fullmatch(value) or len(set(value)) <= FEW_DIFFERENT:
        return
    if characters_per_token(value, path) < FEW_CHARACTERS:
        yield 0, len(value)
        return
    edges = [0, *(x for m in UUID.finditer(value) for x in m.span()), len(value)]
    for low, high in zip(edges[::2], edges[1::2], strict=True):
        start, end, sure = low, low, False
        for m in [*PART.finditer(value, low, high), None]:
            long = m is not None and len(m[0]) >= LEAST_PART
            if m is not None and not (long and KNOWN_FORM.fullmatch(m[0])) and characters_per_token(m[0], path) < FEW_CHARACTERS:
                start, end, sure = start if end > start else m.start(), m.end(), sure or long
                continue
            if sure and end - start >= LEAST_STRING:
                yield start, end
            start = end = high
            sure = False


def find_secrets(text: str, path: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, by start, then kind. Spans of one kind don't overlap."""
    found = []
    if ASSIGN_HINT.search(text):
        found += [(0, m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_VALUE]
    if "AKIA" in text:
        found += [(1, m.start(), m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= LEAST_ACCESS]
    for m in CANDIDATE.finditer(text):
        found += [(2, h.start(), h.end()) for h in HEX.finditer(text, *m.span())]
        found += [(3, m.start() + a, m.start() + b) for a, b in random_spans(m[0], path)]
    return [(KINDS[kind], start, end) for start, kind, end in sorted((s, k, e) for k, s, e in found)]


def scan_secrets(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``spans`` (kind, start, end in code points, end exclusive) of every row. Null and
    empty texts have no spans; repeated rows are scanned again; other columns are ignored."""
    def scan(batch: pa.RecordBatch) -> Iterator[tuple]:
        for key, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist(), strict=True):
            yield key, [{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(text, vocabulary_path)]

    return map_rows(text_rows(docs, id_col, text_col), scan,
                    "id, spans array<struct<kind: string, start: bigint, end: bigint>>")


def redact_secrets(docs: DataFrame, vocabulary_path: str, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text_col`` replaced by ``mark``; overlapping secrets become one
    mark. Everything else, nulls and other columns included, stays as it is."""
    def clean(text: str | None) -> str | None:
        parts, at = [], 0
        for _, start, end in find_secrets(text or "", vocabulary_path):
            if start >= at:
                parts += [text[at:start], mark]
            at = max(at, end)
        return "".join([*parts, text[at:]]) if parts else text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            k = batch.schema.get_field_index(text_col)
            texts = pa.array([clean(t) for t in batch.column(k).to_pylist()], batch.schema.field(k).type)
            yield batch.set_column(k, batch.schema.field(k), texts)

    return docs.mapInArrow(run, docs.schema)
