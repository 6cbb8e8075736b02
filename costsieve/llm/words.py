"""Words of many texts at once, as 64-bit hashes in numpy arrays."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

# Texts are hashed together up to about this many characters, and longer ones in pieces of that length.
GROUP_BYTES = 1 << 18
STEP = 0x9E3779B97F4A7C15  # odd, so its powers have inverses modulo 2**64
WORD_BYTES = np.array([chr(b).isalnum() or b > 127 for b in range(256)])
SPACE_BYTES = np.array([b <= 32 or b == 127 for b in range(256)])
# Beyond ASCII: white space and marks end a word, and in scripts written without spaces each character is one.
BREAK = re.compile("[\x80-\xa9\xab-\xb4\xb6-\xb9\xbb-\xbf\u2000-\u206f\u3000-\u3004\u3008-\u3020\uff00-\uff0f\uff1a-\uff20]")
ALONE = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
WHITE_SPACE = re.compile(r"\s")
BYTE_VALUES = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64)


@dataclass
class Words:
    """``hashes[i]`` is a word of text ``text[i]``; the words of text k are ``bounds[k]:bounds[k + 1]``."""

    hashes: np.ndarray
    text: np.ndarray
    bounds: np.ndarray


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def rising(base: int) -> np.ndarray:
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        return np.multiply.accumulate(factors)

    return rising(STEP), rising(pow(STEP, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def pieces(text: str) -> Iterator[str]:
    """A long text in pieces of about GROUP_BYTES characters, cut at white space."""
    start = 0
    while len(text) - start > GROUP_BYTES and (cut := WHITE_SPACE.search(text, start + GROUP_BYTES)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def _prepared(text: str, marks: bool) -> bytes:
    text = text if marks else text.lower()
    if not text.isascii():
        text = BREAK.sub(" ", text)
        if ALONE.search(text):
            text = ALONE.sub(r" \g<0> ", text)
    return text.encode("utf-8", "replace")


def hash_words(texts: list[str], marks: bool = False) -> Words:
    """Runs of letters and digits, lower-cased; in scripts written without spaces, single characters.
    With ``marks``, case is kept and runs of other visible ASCII characters are words too."""
    if len(texts) > 1 and sum(map(len, texts)) > 2 * GROUP_BYTES or any(len(t) > GROUP_BYTES for t in texts):
        parts = [(k, _hash([piece], marks)) for k, text in enumerate(texts) for piece in pieces(text)]
        text = np.concatenate([np.full(len(part.hashes), k) for k, part in parts])
        hashes = np.concatenate([part.hashes for _, part in parts])
        return Words(hashes, text, np.searchsorted(text, np.arange(len(texts) + 1)))
    return _hash(texts, marks)


def _hash(texts: list[str], marks: bool) -> Words:
    raw = [_prepared(t, marks) for t in texts]
    data = np.frombuffer(b"\n".join(raw) + b"\n", np.uint8)
    kind = WORD_BYTES[data].astype(np.int8)
    if marks:
        kind += 2 * ~(WORD_BYTES | SPACE_BYTES)[data]
    edges = np.flatnonzero(np.diff(kind, prepend=0))
    starts = edges[kind[edges] > 0]
    ends = np.append(edges, len(data))[np.searchsorted(edges, starts) + 1]
    power, inverse = _powers(1 << (len(data) - 1).bit_length() if len(data) > 1 else 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * power[:len(data)], out=sums[1:])
    begin = np.cumsum([0, *(len(r) + 1 for r in raw)])
    text = np.searchsorted(begin, starts, "right") - 1
    return Words(mix((sums[ends] - sums[starts]) * inverse[starts]), text, np.searchsorted(text, np.arange(len(texts) + 1)))


def hash_word(word: str) -> int:
    """The hash that ``hash_words`` gives one word."""
    return int(hash_words([word]).hashes[0])


def groups(texts: list[str]) -> Iterator[slice]:
    """Slices of ``texts`` small enough to hash together."""
    first = size = 0
    for k, text in enumerate(texts):
        size += len(text)
        if size >= GROUP_BYTES:
            yield slice(first, k + 1)
            first, size = k + 1, 0
    if first < len(texts):
        yield slice(first, len(texts))
