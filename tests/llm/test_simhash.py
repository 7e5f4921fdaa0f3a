import random

import xxhash

from tessera.llm.components import connected_components
from tessera.llm.simhash import fingerprint, fingerprint_links, finer_masks, ring_masks, simhash_components


def plain_fingerprint(text, n):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(items, max_distance):
    """Smallest id reachable, by comparing every two fingerprints."""
    low = {i: i for i, _ in items}
    changed = True
    while changed:
        changed = False
        for i, a in items:
            for j, b in items:
                if (a ^ b).bit_count() <= max_distance and low[j] < low[i]:
                    low[i], changed = low[j], True
    return low


def test_masks_leave_no_close_pair_apart():
    rng = random.Random(5)
    for distance in (1, 2, 3, 5):
        masks = ring_masks(distance)
        for _ in range(400):
            flips = sum(1 << b for b in rng.sample(range(64), distance))
            meeting = [m for m in masks if not m & flips]
            assert meeting
            assert any(not f & flips for f in finer_masks(meeting[0], distance))


def test_components_equal_brute_force(spark):
    # Invented texts: chains of small edits, exact copies, odd and missing texts.
    rng = random.Random(3)
    texts = [None, "", " \t\n", "one", "One", "two words", "é É", "a " * 30000]
    for _ in range(12):
        words = [rng.choice("abcdefghij") * rng.randint(1, 4) for _ in range(150)]
        for _ in range(6):
            texts.append(" ".join(words))
            words[rng.randrange(150)] = "edited"
    texts += texts[10:14]
    rows = list(enumerate(texts))
    frame = spark.createDataFrame([(i, t, "x", i) for i, t in rows], "doc_id long, text string, component_id string, key int")
    got = {r.doc_id: r for r in simhash_components(frame).collect()}
    prints = {i: plain_fingerprint(t, 3) for i, t in rows}
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r.component_id for i, r in got.items()} == plain_components(list(prints.items()), 3)
    assert fingerprint(b"One", 3) == fingerprint(b"one", 3)


def test_crowded_keys_are_split_without_losing_links(spark):
    rng = random.Random(9)
    centre = rng.getrandbits(64)
    values = {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for _ in range(300)}
    signed = {v - (1 << 64) if v >> 63 else v: v for v in values}
    frame = spark.createDataFrame([(v,) for v in signed], "value long")
    parts = connected_components(fingerprint_links(frame, 3, crowd=20)).collect()
    low = plain_components([(s, v) for s, v in signed.items()], 3)
    found = {s: s for s in signed} | {r.node: r.component for r in parts}
    assert found == low


def test_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert simhash_components(empty).collect() == []
