"""Ranked search and nearest vectors, compared with plain searches over all rows."""

import math
import re

import numpy as np

from tessera.llm import neighbours, search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]


def every_score(documents, item):
    """Scores of all documents for one item, best first."""
    split = {id: words(text) for id, text in documents if words(text)}
    texts, total = len(split), sum(map(len, split.values()))
    scores = []
    for id, held in split.items():
        length, score = 25 + 75 * len(held) * texts // total, 0
        for word in words(item):
            holding = sum(word in other for other in split.values())
            times = held.count(word)
            rarity = math.floor(1000 * math.log((2 * texts + 2) / (2 * holding + 1)))
            score += rarity * (1_000_000_000 * times // (1000 * times + 8 * length))
        scores.append((-score, id))
    return [(id, -score) for score, id in sorted(scores) if score < 0]


def made_documents():
    rng = np.random.default_rng(3)
    terms = ["alpha", "Beta", "gamma9", "é-tude", "漢字", "the", "of"]
    made = [" ".join(rng.choice(terms, rng.integers(1, 30), p=[0.05, 0.05, 0.05, 0.05, 0.05, 0.4, 0.35])) for _ in range(300)]
    return list(enumerate([*made, None, "", " ;;; ", "ALPHA alpha", "alpha ALPHA", "ALPHA alpha", "of " * 30000]))


def test_ranking_equals_a_full_search(spark, monkeypatch):
    documents = made_documents()
    items = [(0, "alpha, the Beta beta"), (1, "the of é TUDE"), (2, None), (3, "..."), (4, "unseen"), (5, "漢字"), (5, "ALPHA"), (None, "gamma9")]
    rows = spark.createDataFrame([(i, t, 1, "clash") for i, t in documents], "doc_id long, text string, rank int, item_id string")
    asked = spark.createDataFrame([(i, t, 2) for i, t in items], "item_id long, text string, score int")
    expected = sorted(
        (str(item), rank, *match) for item, text in items for rank, match in enumerate(every_score(documents, text)[:10], 1)
    )
    for blocks in (500_000, 5):
        monkeypatch.setattr(search, "BLOCK_TERMS", blocks)
        monkeypatch.setattr(search, "INTERVALS_AT_ONCE", 4)
        got = search.search_documents(rows.repartition(3), asked).collect()
        assert sorted((str(r.item_id), r["rank"], r.doc_id, r.score) for r in got) == expected
    assert search.search_documents(rows.limit(0), asked).count() == 0
    assert search.search_documents(rows, asked.limit(0)).count() == 0


def all_distances(rows, query, k):
    id, vector = query
    near = [(math.dist(vector, other), i) for i, other in rows if i != id]
    return sorted(near)[:k]


def test_nearest_vectors_are_found(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_ROWS", 500)
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((20, 16))
    made = (centres[rng.integers(0, 20, 4000)] + 0.3 * rng.standard_normal((4000, 16))).tolist()
    made[1000:2400] = [made[0]] * 1400  # one vector fills a third of the table
    good = list(enumerate(made))
    odd = [None, [], [0.0] * 16, [math.nan] * 16, [math.inf] * 16, [1.0, None] * 8, [1.0]]
    rows = spark.createDataFrame(
        [(i, v, "clash") for i, v in [*good, *enumerate(odd, 5000)]], "vec_id long, embedding array<double>, score string"
    )
    queries = rows.where("vec_id % 100 = 0")
    found = {}
    for r in neighbours.nearest_neighbours(rows, queries).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
    assert len(found) == 40
    assert found[1000] == [(0.0, 0), *((0.0, i) for i in range(1001, 1010))]
    hits = 0
    for id, near in found.items():
        expected = all_distances(good, good[id], 10)
        assert all(math.isclose(score, math.dist(made[id], made[i])) for score, i in near)
        hits += len({i for _, i in near} & {i for _, i in expected})
    assert hits >= 0.95 * 400


def test_few_or_no_vectors(spark):
    rows = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0]), (None, [1.0, 1.0])], "vec_id long, embedding array<float>")
    got = neighbours.nearest_neighbours(rows, rows).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r["rank"], r.vec_id) for r in got] == [(1, 1, None), (1, 2, 2), (2, 1, None), (2, 2, 1)]
    assert neighbours.nearest_neighbours(rows.limit(0), rows.limit(0)).count() == 0
