"""Quality rules: counts of each text, and its likeness to trusted texts.

Overlapping four-byte pieces of a text are hashed into a fixed number of
buckets; two more count the word pairs that do and don't repeat one word. One
multinomial over the buckets describes trusted texts, another the
whole raw corpus; a text scores the mean log-likelihood ratio of its pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.batches import examples_of, map_texts, text_bytes

HASHED = 1 << 16
BUCKETS = HASHED + 2
SYMBOLS = b"#*$%&|<>"
WINDOW = 8
MAX_EXAMPLES = 20_000
PIECES_AT_ONCE = 1 << 20
THRESHOLD = -0.35
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30


def piece_buckets(text: bytes) -> Iterator[np.ndarray]:
    """Buckets of a text's four-byte pieces and word pairs."""
    words = text.split()
    repeats = sum(map(eq, words, words[1:]))
    yield np.repeat([HASHED, HASHED + 1], [repeats, max(0, len(words) - 1) - repeats])
    for start in range(0, max(0, len(text) - 3), PIECES_AT_ONCE):
        data = np.frombuffer(text[start : start + PIECES_AT_ONCE + 3], np.uint8).astype(np.uint32)
        piece = data[:-3] | data[1:-2] << 8 | data[2:-1] << 16 | data[3:] << 24
        yield (piece * np.uint32(2654435761)) >> np.uint32(16)


def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many pieces of a task's texts fall into each bucket."""
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for text in batch.column("text"):
            for buckets in piece_buckets(text.as_py()):
                counts += np.bincount(buckets, minlength=BUCKETS)
    filled = np.flatnonzero(counts)
    yield pa.RecordBatch.from_pydict({"bucket": filled, "pieces": counts[filled]})


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """Piece counts over all texts; one number per bucket comes to the driver."""
    totals = np.zeros(BUCKETS)
    counted = texts.select("text").mapInArrow(count_pieces, "bucket long, pieces long")
    for row in counted.groupBy("bucket").agg(F.sum("pieces").alias("pieces")).collect():
        totals[row.bucket] = row.pieces
    return totals


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_examples: int = MAX_EXAMPLES,
) -> np.ndarray:
    """Log-likelihood ratio of every bucket, trusted texts over the whole corpus.

    Texts whose label is 1 are trusted; about ``max_examples`` of them are used
    at most. Counts of the raw corpus cover every document. Without trusted
    texts all ratios are 0.
    """
    trusted = bucket_counts(examples_of(documents, labels.where(F.col(label) == 1), id, text, label, max_examples))
    if not trusted.any():
        return np.zeros(BUCKETS, np.float32)
    raw = bucket_counts(documents.select(text_bytes(text).alias("text")))
    share = lambda counts: np.log((counts + 0.5) / (counts.sum() + 0.5 * BUCKETS))
    return (share(trusted) - share(raw)).astype(np.float32)


def repeated_words(words: list[bytes]) -> int:
    """Words inside eight-word windows that occur more than once in the text."""
    places = len(words) - WINDOW + 1
    if places < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    window = np.zeros(places, np.uint64)
    for i in range(WINDOW):
        window = window * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + places]
    order = np.argsort(window, kind="stable")
    same = window[order[1:]] == window[order[:-1]]
    if not same.any():
        return 0
    change = np.zeros(len(words) + 1, np.int64)
    starts = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    np.add.at(change, starts, 1)
    np.add.at(change, starts + WINDOW, -1)
    return int(np.count_nonzero(np.cumsum(change)))


def text_counts(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines and repeated words of a text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(b"".join(words).decode("utf-8", "replace")),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def apply_quality_rules(
    documents: DataFrame,
    ratios: np.ndarray,
    id: str = "doc_id",
    text: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Counts, ``likeness`` and verdict for every text; null counts as empty.

    ``base_failed`` marks texts with fewer than 20 words or with over 30% of
    them inside repeated eight-word windows. Every other text is ``kept`` if
    its mean log-likelihood ratio reaches ``threshold``.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ratios)

    def likeness(text: bytes) -> float:
        sums = [(float(shared.value[b].sum(dtype=float)), len(b)) for b in piece_buckets(text)]
        return sum(s for s, _ in sums) / max(1, sum(n for _, n in sums))

    def make():
        return lambda texts: [*zip(*(text_counts(t) for t in texts)), [likeness(t) for t in texts]]

    counted = map_texts(
        documents.select(id, text),
        text,
        make,
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, likeness double",
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return counted.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("likeness") >= threshold)
    )
