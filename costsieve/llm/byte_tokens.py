"""Ids of whole texts for byte-level vocabularies.

Texts of common characters are split and merged in ``tiktoken``, which joins whichever
neighbours form the token of lowest rank. Texts with other characters or special tokens go
to the ``tokenizers`` library, which is slower.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from costsieve.llm.wordpieces import UNUSUAL, load_ranks

# The splitting rule of byte-level vocabularies where no two white-space characters meet. Looking
# ahead in longer runs of white space takes half of the time, so only texts that have them do.
WORDS = r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
SINGLE_SPACES, ANY_SPACES = WORDS + r"|\s", WORDS + r"|\s+(?!\S)|\s+"
SPACE_RUN = re.compile(r"\s\s")


class ByteEncoder:
    """Packs ids as little-endian unsigned integers of ``width`` bytes: 2 where all ids fit, else 4."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        added = self.tokenizer.get_added_tokens_decoder()
        self.library_only = re.compile("|".join([UNUSUAL.pattern, *(re.escape(t.content) for t in added.values())]))
        ranks = {token: rank for token, rank in load_ranks(path)[0].items() if rank not in added}
        self.single, self.runs = (tiktoken.Encoding("bytes", pat_str=rule, mergeable_ranks=ranks, special_tokens={})
                                  for rule in (SINGLE_SPACES, ANY_SPACES))

    def encode(self, text: str) -> bytes:
        if self.library_only.search(text):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        else:
            ids = (self.runs if SPACE_RUN.search(text) else self.single).encode_ordinary(text)
        return np.array(ids, f"<u{self.width}").tobytes()


@lru_cache(maxsize=1)
def byte_encoder(path: str) -> ByteEncoder:
    """One per worker process."""
    return ByteEncoder(path)
