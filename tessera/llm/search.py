"""Ranked lexical search with range-maximum tables over posting lists.

Documents are searched in shards. A shard knows, for each word that is asked
for, which of its documents hold it and how much it counts there. Sparse tables
give the largest such share in any interval of documents at once, and the sum of
these maxima over the words of an item bounds every score in the interval. The
interval with the highest bound is split at the document where its strongest
word counts most; intervals that can't hold one of the best documents are left.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.batches import map_texts
from tessera.runtime import cut_lineage

# Letters, digits and all bytes beyond ASCII belong to words; A to Z are lower-cased.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
BLOCK_TERMS = 500_000
SHARD_POSTINGS = 1 << 19
INTERVALS_AT_ONCE = 64


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


def term_weight(texts: int, holding: int) -> int:
    """A thousandth-precise logarithm of how rare a word is."""
    return math.floor(1000 * math.log((2 * texts + 2) / (2 * holding + 1)))


class Shard:
    """Posting lists of some documents, one after another, with their sparse tables."""

    def __init__(self, rows: pa.RecordBatch, texts: int, all_words: int):
        sizes = rows.column("n_words").to_numpy()
        order = np.argsort(sizes, kind="stable")  # texts of like length have like shares
        place = np.empty(len(rows), np.int64)
        place[order] = np.arange(len(rows))
        self.ids = rows.column("id").take(pa.array(order))
        self.rank = np.empty(len(rows), np.int64)
        self.rank[pc.sort_indices(self.ids, null_placement="at_start").to_numpy()] = np.arange(len(rows))
        held = rows.column("terms")
        document = np.repeat(np.arange(len(rows)), pc.list_value_length(held).to_numpy(zero_copy_only=False))
        keys = held.flatten().to_numpy().astype(np.int64) * len(rows) + place[document]
        times = rows.column("times").flatten().to_numpy().astype(np.int64)
        length = 25 + 75 * sizes[document] * texts // all_words
        by_term = np.argsort(keys, kind="stable")
        self.keys = keys[by_term]
        self.share = (1_000_000_000 * times // (1000 * times + 8 * length))[by_term]
        self.largest = [np.arange(len(keys), dtype=np.int32)]
        reach = 1
        while 2 * reach <= min(len(rows), len(keys)):
            one, other = self.largest[-1][:-reach], self.largest[-1][reach:]
            self.largest.append(np.where(self.share[one] >= self.share[other], one, other))
            reach *= 2

    def maxima(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Places of the largest shares between posting places; -1 where there are none."""
        found = np.full(start.shape, -1, np.int64)
        level = np.frexp(stop - start)[1] - 1
        for height in range(int(level.max(initial=-1)) + 1):
            here = level == height
            one, other = self.largest[height][start[here]], self.largest[height][stop[here] - (1 << height)]
            found[here] = np.where(self.share[one] >= self.share[other], one, other)
        return found

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the k best documents that score ``least`` or more."""
        base = terms * len(self.ids)
        start = np.searchsorted(self.keys, base)[None]
        stop = np.searchsorted(self.keys, base + len(self.ids))[None]
        bounds, peaks = self.bound(start, stop, weights)
        places, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        while len(bounds):
            order = np.argsort(-bounds, kind="stable")
            first, later = order[:INTERVALS_AT_ONCE], order[INTERVALS_AT_ONCE:]
            document = self.keys[peaks[first]] % len(self.ids)
            wanted = base + document[:, None]
            at = np.searchsorted(self.keys, wanted)
            held = self.keys[np.minimum(at, len(self.keys) - 1)] == wanted
            score = (np.where(held, self.share[np.minimum(at, len(self.keys) - 1)], 0) * weights).sum(axis=1)
            places, scores = np.append(places, document), np.append(scores, score)
            best = np.lexsort((self.rank[places], -scores))[:k]
            places, scores = places[best], scores[best]
            if len(scores) == k:
                least = max(least, scores[-1])
            halves = np.concatenate([start[first], at + held]), np.concatenate([at, stop[first]])
            new_bounds, new_peaks = self.bound(*halves, weights)
            start, stop = np.concatenate([start[later], halves[0]]), np.concatenate([stop[later], halves[1]])
            bounds, peaks = np.concatenate([bounds[later], new_bounds]), np.concatenate([peaks[later], new_peaks])
            open_still = bounds >= least
            start, stop, bounds, peaks = (x[open_still] for x in (start, stop, bounds, peaks))
        good = scores >= least
        return places[good], scores[good]

    def bound(self, start: np.ndarray, stop: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The highest possible score in each interval, and the posting that adds most to it."""
        found = self.maxima(start, stop)
        parts = np.where(found >= 0, self.share[found] * weights, 0)
        return parts.sum(axis=1), found[np.arange(len(found)), parts.argmax(axis=1)]


def posting_slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that no slice holds many postings, beyond those of one document."""
    ends = np.cumsum(pc.list_value_length(batch.column("terms")).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(batch):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + SHARD_POSTINGS, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def matched_words(documents: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``id``, ``n_words``, and the numbers and counts of the known words of every text with a word, stored."""
    shared = documents.sparkSession.sparkContext.broadcast(numbers)

    def make():
        known = shared.value

        def count(texts: list[bytes]):
            split = [words_of(text) for text in texts]
            held = [[(known[w], n) for w, n in Counter(words).items() if w in known] for words in split]
            return [len(words) for words in split], [[t for t, _ in h] for h in held], [[n for _, n in h] for h in held]

        return count

    counted = map_texts(documents, "text", make, "n_words long, terms array<int>, times array<int>")
    return cut_lineage(counted.where("n_words > 0"))


def search_block(documents: DataFrame, items: pa.Table, k: int) -> DataFrame:
    """The k best documents of each shard for some items, as ``number`` of the item, ``id`` and ``score``."""
    asked = [Counter(words_of(text)) for text in items["text"].to_pylist()]
    numbers = {word: number for number, word in enumerate(dict.fromkeys(w for words in asked for w in words))}
    matched = matched_words(documents, numbers)
    texts, all_words = matched.agg(F.count("*"), F.coalesce(F.sum("n_words"), F.lit(0))).first()
    weights = np.zeros(len(numbers), np.int64)
    for row in matched.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[row.term] = term_weight(texts, row["count"])
    queries = []
    for number, words in zip(items["number"].to_pylist(), asked):
        terms = np.array([numbers[w] for w in words], np.int64)
        queries.append((number, terms, weights[terms] * np.array(list(words.values()), np.int64)))
    shared = documents.sparkSession.sparkContext.broadcast([q for q in queries if len(q[1])])
    kind = matched.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reached = {number: [1] * k for number, _, _ in shared.value}
        for batch in batches:
            for part in posting_slices(batch):
                shard = Shard(part, texts, all_words)
                for number, terms, weight in shared.value:
                    places, scores = shard.best(terms, weight, k, reached[number][-1])
                    reached[number] = sorted([*reached[number], *scores.tolist()], reverse=True)[:k]
                    ids = shard.ids.take(pa.array(places))
                    yield pa.RecordBatch.from_arrays([pa.array([number] * len(ids), pa.int64()), ids, pa.array(scores)], ["number", "id", "score"])

    return matched.mapInArrow(run, f"number long, id {kind}, score long")


def search_documents(
    documents: DataFrame,
    items: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    k: int = 10,
) -> DataFrame:
    """Rank all documents for each item by how often they hold its rare words.

    A word is a run of ASCII letters, digits and any other characters beyond
    ASCII. Its share in a document grows with its count there and shrinks with
    the document's length; a score sums the shares times the word's rarity and
    its count in the item. Returns the item's id, ``rank`` from 1, the
    document's id and ``score`` for the ``k`` best documents above 0, equal
    scores by id.

    Items are searched in blocks of about ``BLOCK_TERMS`` words, so what every
    task receives is bounded. Items and documents without words, null ones too,
    have no matches. Repeated items are answered each, and repeated documents
    are ranked each.
    """
    texts = documents.select(F.col(id).alias("id"), F.col(text).alias("text"))
    asked = cut_lineage(
        items.select(
            F.monotonically_increasing_id().alias("number"),
            F.col(item_id).alias("item"),
            F.coalesce(F.col(item_text).cast("binary"), F.lit(bytearray())).alias("text"),
        )
    )
    letters = asked.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + letters // (6 * BLOCK_TERMS)
    found = None
    for block in range(blocks):
        some = asked.where(F.pmod(F.xxhash64("number"), F.lit(blocks)) == block).select("number", "text").toArrow()
        matches = search_block(texts, some, k)
        found = matches if found is None else found.union(matches)
    best = Window.partitionBy("number").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.join(asked.select("number", "item"), "number").select(
        F.col("item").alias(item_id), "rank", F.col("id").alias(id), "score"
    )
