"""Token ids of byte-level BPE vocabularies, as the tokenizers library gives them."""

from __future__ import annotations

import json
import re
from functools import cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Letters, digits and punctuation of Latin text, which all Unicode versions class alike.
LONG_SPACE = re.compile(r"\s{500}")
OTHER_SCRIPTS = re.compile("[^\x00-ɏ‐-‧‰-⁞€]")


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteTokens:
    """Encoder for one vocabulary.

    Latin texts take a faster encoder over the same merge ranks; the tokenizers
    library encodes every other text, and any that holds a special token or a
    long run of white space, on which the faster one would take very long.
    """

    def __init__(self, vocabulary: str):
        spec, letters = json.loads(vocabulary), byte_letters()
        self.exact = Tokenizer.from_str(vocabulary)
        self.exact.no_truncation()
        self.exact.no_padding()
        self.special = [t["content"] for t in spec["added_tokens"]]
        ranks = {
            bytes(letters[c] for c in token): rank
            for token, rank in spec["model"]["vocab"].items()
            if token not in self.special
        }
        self.fast = tiktoken.Encoding("words", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.type = np.dtype("<u2" if self.exact.get_vocab_size() <= 1 << 16 else "<u4")

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text, without added special tokens."""
        latin = text.isascii() or not OTHER_SCRIPTS.search(text)
        if latin and not LONG_SPACE.search(text) and not any(s in text for s in self.special):
            return np.array(self.fast.encode_ordinary(text), self.type)
        return np.array(self.exact.encode(text, add_special_tokens=False).ids, self.type)


@cache
def byte_tokens(vocabulary: str) -> ByteTokens:
    """The encoder of a vocabulary, built once in each Python worker."""
    return ByteTokens(vocabulary)
