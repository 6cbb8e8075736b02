"""Licence notices and identifier expressions in texts.

One Aho-Corasick automaton over word sequences finds notice phrases and identifier
tags. An expression after a tag is read by a shunting-yard parser: WITH binds tighter
than AND, AND tighter than OR.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from costsieve.llm.frames import map_rows, text_rows

# Phrases that count as plain notices, with their labels.
NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# More phrases, and the names licences have in identifier expressions.
MORE_NOTICES = {
    "all rights reserved": "proprietary",
    "creative commons attribution noncommercial": "cc-by-nc",
    "gnu affero general public license": "agpl",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "mozilla public license": "mpl-2",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
}
# Identifiers that notices have another label for.
LABELS = {"apache-2.0": "apache-2", "mpl-2.0": "mpl-2"}
TAG = "spdx license identifier"
# How freely a work may be reused, by the first part of a label; unknown names count as 0.
FREEDOM = {"mit": 1.0, "apache": 1.0, "bsd": 1.0, "isc": 1.0, "cc0": 1.0, "unlicense": 1.0, "zlib": 1.0,
           "mpl": 0.7, "lgpl": 0.7, "gpl": 0.4, "agpl": 0.3, "cc": 0.3, "proprietary": 0.0}
EXCEPTION_GAIN = 0.2

SEPARATORS = bytes(b + 32 if 65 <= b <= 90 else b if chr(b).isdigit() or 97 <= b <= 122 or b > 127 else 32
                   for b in range(128)) + bytes(range(128, 256))
EXPRESSION = re.compile(r"spdx-license-identifier:[ \t]*([^\n]*)", re.I)
TOKEN = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+:-]*")
PRECEDENCE = {"or": 1, "and": 2, "with": 3}


def freedom(name: str) -> float:
    return FREEDOM.get(re.split("[-.]", name.lower())[0], 0.0)


def evaluate(expression: str) -> tuple[list[str], float] | None:
    """The licences an expression names and how freely it lets a work be reused: the best of
    alternatives (OR), the strictest of joint terms (AND), a little more with an exception (WITH).
    Reading stops at the first token that can't continue the expression; None if there is none."""
    output: list[tuple[str, float]] = []
    waiting: list[str] = []
    names: list[str] = []

    def apply(operator: str) -> None:
        (_, right), (name, left) = output.pop(), output.pop()
        output.append((name, max(left, right) if operator == "or" else min(left, right) if operator == "and"
                       else min(1.0, left + EXCEPTION_GAIN)))

    operand_next = True
    for m in TOKEN.finditer(expression):
        token, word = m[0], m[0].lower()
        if operand_next and token == "(":
            waiting.append("(")
        elif operand_next and word not in PRECEDENCE and token != ")":
            word = LABELS.get(word.rstrip("."), word.rstrip("."))
            if waiting[-1:] != ["with"]:
                names.append(word)
            output.append((word, freedom(word)))
            operand_next = False
        elif not operand_next and word in PRECEDENCE:
            while waiting and waiting[-1] != "(" and PRECEDENCE[waiting[-1]] >= PRECEDENCE[word]:
                apply(waiting.pop())
            waiting.append(word)
            operand_next = True
        elif not operand_next and token == ")" and "(" in waiting:
            while (operator := waiting.pop()) != "(":
                apply(operator)
        else:
            break
    if not output:
        return None
    if operand_next:  # an operator or bracket at the end has nothing to join
        while waiting and waiting[-1] == "(":
            waiting.pop()
        if waiting:
            waiting.pop()
    while waiting:
        if (operator := waiting.pop()) != "(":
            apply(operator)
    return names, output[-1][1]


@lru_cache(maxsize=1)
def automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase, label in (NOTICES | MORE_NOTICES | {TAG: ""}).items():
        found.add_word(f" {phrase} ", (phrase, label))
    found.make_automaton()
    return found


def read_licenses(text: str) -> tuple[int, list[dict], float]:
    """Number of words, every match (``phrase``, ``label``, first ``word``; ``notice``: a plain
    notice), and how freely the text may be reused (0 where nothing grants it)."""
    words = text.encode("utf-8", "replace").translate(SEPARATORS).split()
    line = " " + b" ".join(words).decode("utf-8", "replace") + " "
    matches, grades, tags = [], [], False
    counted = start = 0  # spaces up to the last place looked at; matches come in the order of their ends
    for end, (phrase, label) in automaton().iter(line):
        if phrase == TAG:
            tags = True
            continue
        counted, start = counted + line.count(" ", start, end), end
        word = counted - len(phrase.split())  # words before the phrase
        matches.append({"phrase": phrase, "label": label, "word": word, "notice": phrase in NOTICES})
        grades.append(freedom(label))
    for m in EXPRESSION.finditer(text) if tags else ():
        if read := evaluate(m[1]):
            matches += [{"phrase": m[1].strip(), "label": x, "word": None, "notice": False} for x in read[0]]
            grades.append(read[1])
    return len(words), matches, min(grades, default=0.0)


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``n_words``, ``matches`` and ``score`` of every row, repeated rows too. Null and empty
    texts have no words and no matches, score 0; other columns are ignored."""
    def scan(batch: pa.RecordBatch) -> Iterator[tuple]:
        for key, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist(), strict=True):
            yield key, *read_licenses(text)

    return map_rows(text_rows(docs, id_col, text_col), scan,
                    "id, n_words bigint, matches array<struct<phrase: string, label: string, word: bigint, "
                    "notice: boolean>>, score double")
