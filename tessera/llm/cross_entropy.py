"""Cross-entropy difference between a target and a background language model.

Both models have the same form and share one vocabulary, all words of the corpus.
A word's share among those that follow the word before it counts, drawn towards its
share among all words where there is little to go by. A text that the target model
predicts better than the background model, word for word, resembles the target texts.

Every word and every pair counts, however rare. A target text's own words are left
out of the target counts while it is scored, so it has no advantage over others.
Texts are dealt into slices; each slice counts its own words and pairs, and learns
the totals of only those that other slices hold too.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.batches import text_bytes

SLICE_TEXT = 8 << 20
UNSEEN = 0.5
PRIOR = 20
ANY_WORD = np.uint64(0)


class SliceCounts:
    """Words and word pairs of a slice of texts, as 64-bit features with their counts.

    ``word`` and ``pair`` give the place of each word's and each pair's feature
    in ``features``, ``source`` and ``paired`` the text they stand in.
    """

    def __init__(self, rows: pa.Table):
        split = [text.lower().split() for text in rows["text"].to_pylist()]
        sizes = np.array([len(words) for words in split], np.int64)
        hashes = {word: xxhash.xxh64_intdigest(word) for word in {w for words in split for w in words}}
        words = np.fromiter((hashes[w] for words in split for w in words), np.uint64, sizes.sum())
        self.sizes, self.source = sizes, np.repeat(np.arange(len(sizes)), sizes)
        inside = self.source[1:] == self.source[:-1]
        self.paired, self.second = self.source[1:][inside], np.flatnonzero(inside) + 1
        mixed = words[self.second - 1] * np.uint64(0x9E3779B97F4A7C15)
        pairs = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) + words[self.second]
        every = np.concatenate([words, pairs, np.full(len(words), ANY_WORD)])
        self.features, place, counts = np.unique(every, return_inverse=True, return_counts=True)
        self.word, self.pair = place[: len(words)], place[len(words) : len(words) + len(pairs)]
        self.wanted = wanted = np.array(rows["target"].to_pylist(), float)
        texts = np.concatenate([self.source, self.paired, self.source])
        self.counts = np.stack([np.bincount(place, wanted[texts], len(counts)), counts]) if len(every) else np.zeros((2, 0))

    def buckets(self, number: int) -> np.ndarray:
        """Bucket of each feature; features and buckets rise together."""
        return ((self.features >> np.uint64(32)) * np.uint64(number) >> np.uint64(32)).astype(np.int32)

    def seen(self, text: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Counts of features, where target counts leave out the text that a feature is looked up for."""
        found = self.counts[:, place]
        own = np.flatnonzero(self.wanted[text])
        _, same, times = np.unique(text[own] * len(self.features) + place[own], return_inverse=True, return_counts=True)
        found[0, own] -= times[same]
        return found

    def losses(self) -> np.ndarray:
        """Mean loss of each text under the target and the background model; 0 without words.

        What a model has not seen gets the same small share in both, so it adds
        more to the counts of the larger background.
        """
        if not len(self.features):
            return np.zeros((2, len(self.sizes)))
        all_words = self.counts[:, [np.searchsorted(self.features, ANY_WORD)]]
        unseen = UNSEEN * all_words / (all_words[0] or all_words)
        word, pair = self.seen(self.source, self.word), self.seen(self.paired, self.pair)
        share = (word + unseen) / (all_words + 2 * unseen)
        prior = PRIOR * unseen
        share[:, self.second] = (pair + prior * share[:, self.second]) / (word[:, self.second - 1] + prior)
        return np.stack([np.bincount(self.source, s, len(self.sizes)) for s in -np.log(share)]) / np.maximum(1, self.sizes)


def packed(values: np.ndarray, kind: str) -> bytes:
    """Numbers as bytes, the lowest byte of all first. Features in order and small
    counts share their high bytes, which then take hardly any room in a shuffle."""
    return values.astype(kind).view("u1").reshape(-1, np.dtype(kind).itemsize).T.tobytes()


def unpacked(value: pa.BinaryScalar, kind: str) -> np.ndarray:
    planes = np.frombuffer(value.as_buffer(), "u1").reshape(np.dtype(kind).itemsize, -1)
    return planes.T.copy().view(kind).ravel()


def marked_texts(rows: pa.Table) -> pa.Table:
    """The texts of a slice, with ``target`` where one of the slice's marks has their id."""
    marks, texts = rows.filter(rows["mark"]), rows.filter(pc.invert(rows["mark"]))
    return texts.append_column("target", pc.is_in(texts["id"], value_set=marks["id"].combine_chunks()))


def slice_counts(rows: pa.Table, buckets: int) -> pa.Table:
    """The features of a slice and their counts, one row for each bucket."""
    held = SliceCounts(marked_texts(rows))
    found, start = np.unique(held.buckets(buckets), return_index=True)
    parts = [np.split(values, start[1:]) if len(found) else [] for values in (held.features, *held.counts)]
    return pa.table(
        {
            "bucket": pa.array(found, pa.int32()),
            "slice": pa.array([rows["slice"][0].as_py()] * len(found), pa.int32()),
            "features": pa.array([packed(part, "<u8") for part in parts[0]], pa.binary()),
            "target": pa.array([packed(part, "<u4") for part in parts[1]], pa.binary()),
            "background": pa.array([packed(part, "<u4") for part in parts[2]], pa.binary()),
        }
    )


def shared_totals(rows: pa.Table) -> pa.Table:
    """Totals of the features in a bucket that several slices hold, and a bit for each feature of a slice that says whether it is one of these."""
    features, *counts = ([unpacked(v, kind) for v in rows[c]] for c, kind in (("features", "<u8"), ("target", "<u4"), ("background", "<u4")))
    ends = np.cumsum([len(part) for part in features])[:-1]
    _, same, slices = np.unique(np.concatenate(features), return_inverse=True, return_counts=True)
    totals = [np.split(np.bincount(same, np.concatenate(count))[same], ends) for count in counts]
    shared = np.split(slices[same] > 1, ends)
    return pa.table(
        {
            "slice": rows["slice"],
            "bucket": rows["bucket"],
            "shared": pa.array([np.packbits(held).tobytes() for held in shared], pa.binary()),
            "target": pa.array([packed(total[held], "<u8") for total, held in zip(totals[0], shared)], pa.binary()),
            "background": pa.array([packed(total[held], "<u8") for total, held in zip(totals[1], shared)], pa.binary()),
        }
    )


def loss_differences(
    documents: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "quality"
) -> DataFrame:
    """Score every text by both models; a difference below 0 resembles the target.

    The background model counts all documents, the target model all those that
    ``labels`` marks with 1. Words are split at ASCII white space, with A to Z
    lower-cased. Returns the id, ``n_words``, the mean losses ``target_loss`` and
    ``background_loss``, and their ``difference``. Texts without words, null
    ones too, have losses of 0; without target texts only the background model
    knows anything. Repeated rows are counted and scored each;
    rows that repeat an id are worked on together.
    """
    texts = documents.select(F.col(id).alias("id"), text_bytes(text).alias("text"), F.lit(False).alias("mark"))
    slices = 1 + (texts.agg(F.sum(F.length("text"))).first()[0] or 0) // SLICE_TEXT
    good = labels.where((F.col(label) == 1) & F.col(id).isNotNull()).select(F.col(id).cast(texts.schema["id"].dataType).alias("id")).distinct()
    # Marks go to the slice of their id, so that no join has to move the texts.
    home = F.when(F.col("id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("id"))
    dealt = texts.unionByName(good.select("id", F.lit(bytearray()).alias("text"), F.lit(True).alias("mark"))).withColumn(
        "slice", F.pmod(home, F.lit(slices)).cast("int")
    )
    counted = dealt.groupBy("slice").applyInArrow(
        lambda rows: slice_counts(rows, slices), "bucket int, slice int, features binary, target binary, background binary"
    )
    totals = counted.groupBy("bucket").applyInArrow(shared_totals, "slice int, bucket int, shared binary, target binary, background binary")
    kind = dealt.schema["id"].dataType.simpleString()

    def score(rows: pa.Table, known: pa.Table) -> pa.Table:
        rows = marked_texts(rows)
        held = SliceCounts(rows)
        start = np.searchsorted(held.buckets(slices), known["bucket"].to_numpy())
        for first, shared, *counts in zip(start, *(known[c] for c in ("shared", "target", "background"))):
            here = first + np.flatnonzero(np.unpackbits(np.frombuffer(shared.as_buffer(), "u1")))
            held.counts[:, here] = [unpacked(count, "<u8") for count in counts]
        target, background = held.losses()
        columns = {"id": rows["id"], "n_words": held.sizes, "target_loss": target, "background_loss": background}
        return pa.table(columns)

    scored = dealt.groupBy("slice").cogroup(totals.groupBy("slice")).applyInArrow(
        score, f"id {kind}, n_words long, target_loss double, background_loss double"
    )
    return scored.select(
        F.col("id").alias(id), "n_words", "target_loss", "background_loss", (F.col("target_loss") - F.col("background_loss")).alias("difference")
    )
