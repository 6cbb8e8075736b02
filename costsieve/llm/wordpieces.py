"""Exact BPE ids of whole texts for a vocabulary with end-of-word marks.

Merging runs in ``tiktoken``, a whole text to a call. It joins whichever
neighbours form the token of lowest rank, which gives the ids of the vocabulary's
own merge list because every token, merged by itself, comes from its own pair;
``unmatched_merges`` lists the tokens of a vocabulary for which that is not so.
Texts with letters beyond Latin-1, special tokens or unusual white space go to the
``tokenizers`` library, which is slower.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# Stands for the vocabulary's end-of-word mark: no word merged here holds this character.
WORD_END = "\x00"
# Characters whose lower case, composed form and class depend on no neighbour.
UNUSUAL = re.compile("[^\n -~À-ÖØ-öø-ÿ]")
SPECIAL = "<|"  # may start a special token
# Where the vocabulary's rule splits inside a run without white space, apart from letters: a
# contraction, a digit, or a run of marks. One class comes first, which is fast to search for.
PIECE = re.compile("[!-@\\[-`{-~](?:(?<=')(?:s|t|re|ve|m|ll|d)|(?<=[0-9])|[!-/:-@\\[-`{-~]*)")


def _byte_of_letter() -> dict[str, int]:
    """The vocabulary writes each byte as a printable letter: itself where printable,
    else the next free code point from 256."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


def _token_bytes(token: str, letters: dict[str, int], suffix: str) -> bytes:
    ends = bool(suffix) and token.endswith(suffix) and token != suffix
    return bytes(letters[c] for c in token.removesuffix(suffix if ends else "")) + WORD_END.encode() * ends


def load_ranks(path: str) -> tuple[dict[bytes, int], list[tuple[bytes, bytes]]]:
    """Token bytes with their ids, which rise in merge order, and the merge list, from a vocabulary file."""
    with open(path, encoding="utf-8") as f:
        model = json.load(f)["model"]
    letters, suffix = _byte_of_letter(), model["end_of_word_suffix"] or ""
    ranks = {_token_bytes(t, letters, suffix): i for t, i in model["vocab"].items()}
    pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
    return ranks, [(_token_bytes(a, letters, suffix), _token_bytes(b, letters, suffix)) for a, b in pairs]


def unmatched_merges(path: str) -> list[bytes]:
    """Tokens that merging by lowest rank would not reach from the pair the merge list names."""
    ranks, merges = load_ranks(path)
    found = []
    for a, b in merges:
        token, end = a + b, WORD_END.encode()
        parts = [bytes([x]) for x in token.removesuffix(end)]
        parts[-1] += end * token.endswith(end)
        while len(parts) > 2:
            rank, k = min((ranks.get(x + y, len(ranks)), k) for k, (x, y) in enumerate(zip(parts, parts[1:])))
            if rank >= ranks[token]:
                break
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        if parts != [a, b]:
            found.append(token)
    return found


class Merger:
    """Ids are packed as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        ranks, _ = load_ranks(path)
        self.words = tiktoken.Encoding("words", pat_str="[^\\x00]+\\x00", mergeable_ranks=ranks, special_tokens={})
        self.ends = np.zeros(len(ranks), bool)
        self.ends[[i for token, i in ranks.items() if token.endswith(WORD_END.encode())]] = True
        self.names = [self.tokenizer.id_to_token(i) for i in range(self.tokenizer.get_vocab_size())]

    def encode(self, text: str) -> bytes:
        if SPECIAL in text or UNUSUAL.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        pieces = PIECE.sub("\0\\g<0>\0", text.lower()).replace(" ", WORD_END).replace("\n", WORD_END)
        return self.words.encode_to_numpy(pieces + WORD_END).astype("<u4", copy=False).tobytes()

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of lower-case words and punctuation runs, merged in one call."""
        ids = self.words.encode_to_numpy("".join(w + WORD_END for w in words)).astype("<u4", copy=False)
        cuts = [0, *(4 * (np.flatnonzero(self.ends[ids]) + 1)).tolist()]
        data = ids.tobytes()
        return [data[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]

    def decode(self, ids: bytes) -> str:
        """The tokens' own strings, separated by spaces, as the vocabulary file (without a decoder) asks."""
        return " ".join(map(self.names.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def merger(path: str) -> Merger:
    """One per worker process."""
    return Merger(path)
