"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A letter trigram is the product
of its three letter vectors, each rotated by its place; a text is the sum of
its trigrams, and a language is the sum of its normalised example texts.
A text gets the language whose profile has the highest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.batches import map_texts, slices, text_bytes

UNDETERMINED = "und"
DIMENSIONS = 1024
CODES = 128
MAX_EXAMPLES = 20_000
CELLS = 1 << 23


@dataclass(frozen=True)
class LanguageProfiles:
    languages: list[str]
    vectors: np.ndarray


@cache
def letter_codes() -> np.ndarray:
    """Code of every code point: 0 unless it is a letter, one code each for a to z."""
    codes = np.zeros(0x110000, np.int32)
    for point in range(0x110000):
        if chr(point).isalpha():
            codes[point] = point - 96 if 97 <= point <= 122 else 27 + point % (CODES - 27)
    return codes


@cache
def letter_vectors() -> np.ndarray:
    return np.random.default_rng(7).choice(np.float32([-1, 1]), (CODES, DIMENSIONS))


def text_vectors(texts: list[bytes]) -> np.ndarray:
    """Unit vector of each text; all zeros where it has no letter.

    Trigrams stay inside a word and the boundary on either side of it.
    """
    words = [t.decode("utf-8", "replace").lower() for t in texts]
    points = np.frombuffer(("\0" + "\0".join(words) + "\0").encode("utf-32-le", "replace"), "<u4")
    codes = letter_codes()[points]
    middle = np.flatnonzero(codes)
    document = np.repeat(np.arange(len(texts)), [len(w) + 1 for w in words])[middle - 1]
    trigram = (codes[middle - 1] * CODES + codes[middle]) * CODES + codes[middle + 1]
    seen = np.zeros(CODES**3, bool)
    seen[trigram] = True
    present = np.flatnonzero(seen)
    place = np.cumsum(seen, dtype=np.int32)[trigram] - 1
    total = np.zeros((len(texts), DIMENSIONS), np.float32)
    first, second, third = (np.roll(letter_vectors(), shift, axis=1) for shift in (2, 1, 0))
    width = max(1, CELLS // (DIMENSIONS + len(texts)))
    for start in range(0, len(present), width):
        block = present[start : start + width]
        inside = (place >= start) & (place < start + width) if len(present) > width else slice(None)
        cell = document[inside] * len(block) + place[inside] - start
        counts = np.bincount(cell, minlength=len(texts) * len(block)).reshape(len(texts), -1)
        bound = first[block // CODES**2] * second[block // CODES % CODES] * third[block % CODES]
        total += counts.astype(np.float32) @ bound
    length = np.linalg.norm(total, axis=1, keepdims=True)
    return np.divide(total, length, out=total, where=length > 0)


def language_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One summed vector for each language of a slice, from language and text."""
    for batch in batches:
        for part in slices(batch, "text"):
            vectors = text_vectors(part.column("text").to_pylist())
            named = part.column("language").to_numpy(zero_copy_only=False)
            languages = sorted(set(named))
            sums = [vectors[named == x].sum(axis=0, dtype=float).tolist() for x in languages]
            yield pa.RecordBatch.from_pydict({"language": languages, "vector": sums})


def fit_language_profiles(
    examples: DataFrame, text: str = "text", language: str = "lang", max_examples: int = MAX_EXAMPLES
) -> LanguageProfiles:
    """Learn one profile per language from labelled texts.

    About ``max_examples`` rows are used at most, a seeded sample over the
    whole table. Rows without a language are left out. The result holds one
    vector per language.
    """
    known = examples.select(F.col(language).alias("language"), text_bytes(text).alias("text")).where(
        "language IS NOT NULL"
    )
    share = min(1.0, max_examples / max(1, known.count()))
    sampled = known.sample(fraction=share, seed=11) if share < 1 else known
    sums = (
        sampled.mapInArrow(language_sums, "language string, vector array<double>")
        .select("language", F.posexplode("vector").alias("place", "value"))
        .groupBy("language", "place")
        .agg(F.sum("value").alias("value"))
        .collect()
    )
    languages = sorted({r.language for r in sums})
    profiles = np.zeros((len(languages), DIMENSIONS), np.float32)
    for r in sums:
        profiles[languages.index(r.language), r.place] = r.value
    length = np.linalg.norm(profiles, axis=1, keepdims=True)
    return LanguageProfiles(languages, profiles / np.where(length > 0, length, 1))


def identify_language(
    documents: DataFrame, profiles: LanguageProfiles, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Language of every text: the id, ``lang_pred`` and ``score``, its cosine from 0 to 1.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text when no language was learned. Ties go to the language that
    comes first in alphabetical order.
    """

    def make():
        def predict(texts: list[bytes]):
            vectors = text_vectors(texts)
            if not profiles.languages:
                return [UNDETERMINED] * len(texts), np.zeros(len(texts))
            cosine = vectors @ profiles.vectors.T
            best = cosine.argmax(axis=1)
            lettered = vectors.any(axis=1)
            names = [profiles.languages[b] if ok else UNDETERMINED for b, ok in zip(best, lettered)]
            return names, np.where(lettered, np.clip(cosine.max(axis=1), 0, 1), 0).astype(float)

        return predict

    return map_texts(documents.select(id, text), text, make, "lang_pred string, score double")
