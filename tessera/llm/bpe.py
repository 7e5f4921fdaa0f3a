"""Encode and decode texts with a BPE vocabulary, reusing shared chunks.

A rolling hash over the characters cuts texts where their content says so, so
that passages found in several documents give the same chunks wherever they
stand. A chunk's whole words are encoded once. Cuts may fall inside a word:
the word's halves are then joined again and encoded as one, after which the
ids agree with those of the uncut text.
"""

from __future__ import annotations

import json
from array import array
from functools import cache
from hashlib import sha256
from string import punctuation

import numpy as np
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tessera.llm.batches import map_texts
from tessera.llm.tokens import OTHER_SCRIPTS, byte_letters

HASH_WINDOW = 16
CHUNK_BITS = 6
MULTIPLIER = 0x9E3779B97F4A7C15
STRETCH = 1 << 18
MOST_WORDS = 400_000
MOST_CHUNKS = 100_000
# White space to str.split(), but not to the tokenizers library.
SEPARATORS = "\x1c\x1d\x1e\x1f"
WORD_END = "\0"
WORD_END_LETTER = next(letter for letter, byte in byte_letters().items() if byte == 0)

Encoded = tuple[int, bytes, str]


@cache
def multiplier_powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse, modulo 2 to the 64."""
    inverse = pow(MULTIPLIER, -1, 1 << 64)
    powers = [np.full(STRETCH + HASH_WINDOW, m, np.uint64) for m in (MULTIPLIER, inverse)]
    return np.multiply.accumulate(powers[0]), np.multiply.accumulate(powers[1])


def chunk_ends(text: str) -> list[int]:
    """Places where the hash of the last characters says to cut, and the text's end."""
    forward, back = multiplier_powers()
    ends: list[int] = []
    for start in range(0, len(text), STRETCH):
        first = max(0, start - HASH_WINDOW)
        points = np.frombuffer(text[first : start + STRETCH].encode("utf-32-le", "replace"), "<u4")
        sums = np.cumsum(points * forward[: len(points)], dtype=np.uint64)
        window = (sums[HASH_WINDOW:] - sums[:-HASH_WINDOW]) * back[HASH_WINDOW : len(points)]
        ends += (np.flatnonzero(window >> np.uint64(64 - CHUNK_BITS) == 0) + first + HASH_WINDOW + 1).tolist()
    return [*(e for e in ends if e < len(text)), len(text)]


class WordTokens:
    """Encoder for vocabularies whose words end at white space, which has no tokens.

    Encoded words and chunks are kept for the next documents, up to a fixed
    number of each.
    """

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        if spec["decoder"] or spec["model"].get("end_of_word_suffix") is None:
            raise ValueError("a BPE vocabulary with word ends and no decoder is needed")
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.names = {rank: token for token, rank in spec["model"]["vocab"].items()}
        # The same merges over bytes, the end of a word being a byte of its own: quicker for single words.
        letters, end = byte_letters(), spec["model"]["end_of_word_suffix"]
        ranks = {}
        for token, rank in spec["model"]["vocab"].items():
            letters_only = token.removesuffix(end)
            if len(letters_only) == 1 or WORD_END_LETTER not in letters_only and letters.keys() >= set(letters_only):
                ranks[bytes(letters[c] for c in letters_only) + WORD_END.encode() * (token != letters_only)] = rank
        self.latin = tiktoken.Encoding("words", pat_str=f"[^{WORD_END}]+{WORD_END}", mergeable_ranks=ranks, special_tokens={})
        self.words: dict[str, Encoded] = {}
        self.chunks: dict[str, tuple[str, Encoded | None, str]] = {}

    def whole(self, text: str) -> Encoded:
        """Number of ids, the ids as bytes, and the decoded text."""
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return len(ids), array("I", ids).tobytes(), self.tokenizer.decode(ids, skip_special_tokens=False)

    def word(self, word: str) -> Encoded:
        """As :meth:`whole`. Latin words are encoded once for all capitals and closing punctuation."""
        if (known := self.words.get(word)) is None:
            stem = word.rstrip(punctuation)
            plain = stem.lower()
            if len(plain) != len(stem) or not stem.isalpha() or OTHER_SCRIPTS.search(stem):
                known = self.whole(word)
            elif plain != word:
                known = joined([self.word(part) for part in (plain, word[len(stem) :]) if part])
            else:
                ids = self.latin.encode_ordinary(word + WORD_END)
                known = len(ids), array("I", ids).tobytes(), " ".join([self.names[i] for i in ids])
            if len(self.words) >= MOST_WORDS:
                self.words.clear()
            self.words[word] = known
        return known

    def chunk(self, chunk: str) -> tuple[str, Encoded | None, str]:
        """The cut word at the start, the whole words encoded, and the cut word at the end.

        Without white space there are no whole words, and all of it is the start.
        """
        if (known := self.chunks.get(chunk)) is None:
            words = chunk.split()
            if len(words) == 1 and len(words[0]) == len(chunk):
                known = chunk, None, ""
            else:
                head = "" if chunk[0].isspace() else words.pop(0)
                tail = "" if chunk[-1].isspace() else words.pop()
                known = head, joined([self.word(w) for w in words]), tail
            if len(self.chunks) >= MOST_CHUNKS:
                self.chunks.clear()
            self.chunks[chunk] = known
        return known

    def encode(self, text: str) -> Encoded:
        """As :meth:`whole`, by way of chunks."""
        if any(s in text for s in SEPARATORS):
            return self.whole(text)
        parts: list[Encoded] = []
        start, open_word = 0, ""
        for end in chunk_ends(text) if text else []:
            head, middle, tail = self.chunk(text[start:end])
            start, open_word = end, open_word + head
            if middle is not None:
                if open_word:
                    parts.append(self.word(open_word))
                parts.append(middle)
                open_word = tail
        if open_word:
            parts.append(self.word(open_word))
        return joined(parts)


def joined(parts: list[Encoded]) -> Encoded:
    """Encoded words in a row; decoding puts one space between tokens."""
    parts = [p for p in parts if p[0]]
    return sum([p[0] for p in parts]), b"".join([p[1] for p in parts]), " ".join([p[2] for p in parts])


@cache
def word_tokens(vocabulary: str) -> WordTokens:
    """The encoder of a vocabulary, kept with its words and chunks in each Python worker."""
    return WordTokens(vocabulary)


def encode_documents(documents: DataFrame, vocabulary: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text and decode it again.

    ``vocabulary`` is the tokenizer's JSON. Returns the id, ``n_tokens``,
    ``ids`` (little-endian unsigned 32-bit numbers) and ``decoded``. A null
    text counts as empty and has no tokens.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def make():
        encoder = word_tokens(shared.value)
        return lambda texts: zip(*(encoder.encode(t.decode("utf-8", "replace")) for t in texts))

    return map_texts(documents.select(id, text), text, make, "n_tokens long, ids binary, decoded string")


def encoding_digests(documents: DataFrame, vocabulary: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Number of tokens, and SHA-256 of the ids and of the decoded text, without moving either."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def make():
        encoder = word_tokens(shared.value)

        def digest(texts: list[bytes]):
            made = [encoder.encode(t.decode("utf-8", "replace")) for t in texts]
            return (
                [m[0] for m in made],
                [sha256(m[1]).hexdigest() for m in made],
                [sha256(m[2].encode()).hexdigest() for m in made],
            )

        return digest

    return map_texts(
        documents.select(id, text), text, make, "n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
