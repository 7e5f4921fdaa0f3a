"""Near-duplicate texts by SimHash, found with pigeonring filtering.

Two fingerprints that differ in few bits must, somewhere on the ring of their
eight segments, start a chain whose running number of differing bits stays
within its proportional budget at every length. The first segments of such a
chain are equal and the next ones hold at most one difference, so one half of
those is equal too. These equal bits are the keys under which candidates meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.batches import map_texts
from tessera.llm.components import connected_components
from tessera.runtime import cut_lineage

SEED = 42
SEGMENTS = 8
CROWD = 4096
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """64-bit SimHash of a text's word shingles; 0 without words.

    Letters A to Z are lower-cased and words split at ASCII white space. A
    text with fewer words than a shingle is one shingle. A bit is set if it is
    set in over half of the shingles' XXH64 values, repeats included.
    """
    words = text.lower().split()
    if not words:
        return 0
    runs = [words[i:] for i in range(shingle_words)] if len(words) >= shingle_words else [[b" ".join(words)]]
    shingles = map(b" ".join, zip(*runs))
    total, counts = max(1, len(words) - shingle_words + 1), np.zeros(64, np.int64)
    for start in range(0, total, SHINGLES_AT_ONCE):
        here = min(SHINGLES_AT_ONCE, total - start)
        hashes = np.fromiter((xxhash.xxh64_intdigest(next(shingles), SEED) for _ in range(here)), ">u8", here)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(here, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > total).tobytes(), "big", signed=True)


def fingerprints(documents: DataFrame, id: str, text: str, shingle_words: int) -> DataFrame:
    """The id and the ``fingerprint`` of every text, as a signed long."""
    return map_texts(
        documents.select(id, text),
        text,
        lambda: lambda texts: [[fingerprint(t, shingle_words) for t in texts]],
        "fingerprint long",
    )


def ring_masks(max_distance: int) -> list[int]:
    """Bit masks of the chain starts: fingerprints within the distance agree under one at least."""
    if not 0 < max_distance < SEGMENTS:
        raise ValueError(f"the distance must lie between 1 and {SEGMENTS - 1}")
    width = 64 // SEGMENTS
    equal = max(n for n in range(SEGMENTS) if n * max_distance < SEGMENTS)
    single = max(n for n in range(SEGMENTS + 1) if n * max_distance < 2 * SEGMENTS)
    half = (single - equal) * width // 2
    masks = []
    for start in range(SEGMENTS):
        for skipped in (0, half):
            bits = [*range(equal * width), *range(equal * width + skipped, equal * width + skipped + half)]
            masks.append(sum(1 << (start * width + b) % 64 for b in bits))
    return masks


def finer_masks(mask: int, max_distance: int) -> list[int]:
    """Masks that add to ``mask`` most of its open bits, leaving out few groups of them.

    The open bits fall into groups of which at most ``max_distance`` can hold
    a difference, so two close fingerprints agree under one of the masks.
    """
    open_bits = [b for b in range(64) if not mask >> b & 1]
    groups = [open_bits[i :: 2 * max_distance] for i in range(2 * max_distance)]
    return [
        mask | sum(1 << b for group in equal for b in group)
        for equal in combinations([g for g in groups if g], max(0, sum(map(bool, groups)) - max_distance))
    ]


def signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def close_links(values: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Links that join all close fingerprints, each to the first of its group: fewer than there are values."""
    root, bits = np.arange(len(values)), values.view(np.uint64)
    for i in range(len(values) - 1):
        near = np.flatnonzero(np.bitwise_count(bits[i + 1 :] ^ bits[i]) <= max_distance) + i + 1
        apart = np.unique(root[near])
        if len(apart) and (len(apart) > 1 or apart[0] != root[i]):
            joined = np.append(apart, root[i])
            root[np.isin(root, joined)] = joined.min()
    linked = np.flatnonzero(root != np.arange(len(values)))
    return [(int(values[i]), int(values[root[i]])) for i in linked]


def fingerprint_links(values: DataFrame, max_distance: int, crowd: int = CROWD) -> DataFrame:
    """Links (``a``, ``b``) that connect every two fingerprints within the distance.

    ``values`` holds distinct fingerprints in ``value``. Fingerprints meet under
    equal masked bits. Where more than ``crowd`` of them meet, they are dealt
    again under finer masks instead, until every meeting is small enough to
    compare in one task; masks that leave few bits open can't be crowded.
    """
    spark = values.sparkSession

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple[int, int]] = []
            for group in batch.column("group"):
                found += close_links(group.values.to_numpy(), max_distance)
            yield pa.RecordBatch.from_arrays(
                [pa.array([link[end] for link in found], pa.int64()) for end in (0, 1)], names=["a", "b"]
            )

    masks = ring_masks(max_distance)
    waiting = values.select("value", F.explode(F.array(*(F.lit(signed(m)) for m in masks))).alias("mask"))
    links = None
    while True:
        keyed = waiting.select("mask", F.col("value").bitwiseAND(F.col("mask")).alias("key"), "value")
        meetings = keyed.groupBy("mask", "key").agg(F.count("*").alias("size")).where("size > 1")
        met = cut_lineage(keyed.join(meetings, ["mask", "key"]))
        groups = met.where(F.col("size") <= crowd).groupBy("mask", "key").agg(F.collect_list("value").alias("group"))
        found = groups.select("group").mapInArrow(search, "a long, b long").distinct()
        links = found if links is None else links.union(found)
        crowded = met.where(F.col("size") > crowd)
        if crowded.isEmpty():
            return links
        steps = [(signed(m), signed(f)) for m in masks for f in finer_masks(m, max_distance)]
        finer = spark.createDataFrame(steps, "mask long, finer long").distinct()
        waiting = crowded.join(F.broadcast(finer), "mask").select("value", F.col("finer").alias("mask")).distinct()
        masks = sorted({f % (1 << 64) for _, f in steps})


def simhash_components(
    documents: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
    crowd: int = CROWD,
) -> DataFrame:
    """Group texts whose fingerprints are linked, directly or through others.

    Two fingerprints are linked if at most ``max_distance`` of their 64 bits
    differ. Returns one row per document: the id, ``fingerprint`` as 16
    hexadecimal digits, and ``component_id``, the smallest id in its group.
    Null, empty and blank texts share fingerprint zero. Repeated rows stay.
    """
    marked = cut_lineage(fingerprints(documents, id, text, shingle_words))
    classes = marked.groupBy(F.col("fingerprint").alias("value")).agg(F.min(id).alias("low"))
    parts = connected_components(fingerprint_links(classes.select("value"), max_distance, crowd))
    merged = classes.join(parts, F.col("value") == F.col("node"), "left").select(
        "value", "low", F.coalesce("component", "value").alias("component")
    )
    lowest = merged.groupBy("component").agg(F.min("low").alias("component_id"))
    named = merged.join(lowest, "component").select(F.col("value").alias("fingerprint"), "component_id")
    return marked.join(named, "fingerprint").select(
        id, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
