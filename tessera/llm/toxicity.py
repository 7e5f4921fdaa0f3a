"""Toxicity scores from the nearest labelled examples by TF-IDF cosine.

Terms are words cut to four letters, so that inflected forms of a word meet, and
rare terms weigh more. Similar examples stand together in small blocks of an
inverted index. For each term and block the index knows the largest weight, which
bounds every cosine in the block: blocks that can't hold a nearest example are
never opened, and the neighbours found are exact. The few terms that many examples
hold are summed up for all examples at once, which makes the bounds tighter. The votes of the neighbours are
calibrated on the examples themselves, each scored without its own vote.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.batches import examples_of, map_texts, slices

WORD_BEGINNING = re.compile(r"([^\W\d_]{1,4})[^\W\d_]*")
MAX_EXAMPLES = 6_000
BLOCK = 128
FIRST_BLOCKS = 4
COMMON_SHARE = 1 / 32
NEIGHBOURS = 25
PRIOR_VOTES = 1.0
ROUNDING = 2e-6
EVIDENCE = 3


def term_counts(text: bytes) -> Counter[str]:
    return Counter(WORD_BEGINNING.findall(text.decode("utf-8", "replace").lower()))


@dataclass(frozen=True)
class ToxicityModel:
    """Labelled examples as unit vectors over their terms, in blocks.

    Terms are numbered from the most common one on. ``common`` has the weights
    of those that over ``COMMON_SHARE`` of the examples hold; for the others,
    ``starts``, ``places`` and ``weights`` list, for block after block and
    inside it term after term, the examples that hold the term; ``largest``
    has the highest weight of each term in each block. ``votes`` and ``rates``
    map a share of toxic votes to the rate of toxic texts at that share.
    """

    terms: dict[str, int]
    rarity: np.ndarray
    unseen: float
    labels: np.ndarray
    ids: list
    common: np.ndarray
    starts: np.ndarray
    places: np.ndarray
    weights: np.ndarray
    largest: np.ndarray
    base_rate: float
    votes: np.ndarray
    rates: np.ndarray

    def vector(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Known terms of a text and their weights; unknown terms lengthen the vector they are part of."""
        held = term_counts(text)
        number = np.fromiter(map(self.terms.get, held, repeat(-1)), np.int64, len(held))
        often = 1 + np.log(np.fromiter(held.values(), np.float64, len(held)))
        unknown, order = often[number < 0], np.argsort(number)[np.count_nonzero(number < 0) :]
        found = number[order]
        weight = often[order] * self.rarity[found]
        return found, weight / (np.sqrt(weight @ weight + self.unseen**2 * (unknown @ unknown)) or 1)

    def rare_parts(self, blocks: np.ndarray, found: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """What the less common terms add to the cosines of the examples in some blocks, 0 elsewhere."""
        cells = (blocks[:, None] * len(self.largest) + found).ravel()
        start, size = self.starts[cells], self.starts[cells + 1] - self.starts[cells]
        here = np.repeat(start - np.cumsum(size) + size, size)
        here += np.arange(len(here), dtype=here.dtype)
        shares = self.weights[here] * np.repeat(np.concatenate([weight] * len(blocks)), size)
        return np.bincount(self.places[here], shares, len(self.labels))

    def common_parts(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """What the common terms add to the cosine of each text with each example."""
        held = np.zeros((len(vectors), len(self.common)), np.float32)
        for row, (found, weight) in zip(held, vectors):
            split = np.searchsorted(found, len(row))
            row[found[:split]] = weight[:split]
        return held @ self.common

    def neighbours(
        self, found: np.ndarray, weight: np.ndarray, k: int, parts: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """The k nearest examples and their cosines; ties go to the example listed first.

        ``parts`` is the text's row of ``common_parts``, if it is known already.
        """
        parts = self.common_parts([(found, weight)])[0] if parts is None else parts
        cosine, split = parts.astype(np.float64), np.searchsorted(found, len(self.common))
        found, weight = found[split:] - len(self.common), weight[split:]
        parts = np.maximum.reduceat(cosine, np.arange(0, len(cosine), BLOCK)) if len(cosine) else cosine
        bounds = parts + weight @ self.largest[found] + ROUNDING
        order = np.argsort(-bounds, kind="stable")
        opened, least, start, size = np.zeros(len(parts), bool), ROUNDING, 0, FIRST_BLOCKS
        near = np.zeros(0, np.int64)
        while start < len(order) and bounds[order[start]] >= least:
            blocks = order[start : start + size]
            blocks = blocks[bounds[blocks] >= least]
            opened[blocks] = True
            cosine += self.rare_parts(blocks, found, weight)
            start, size = start + size, 2 * size
            near = np.flatnonzero(np.repeat(opened, BLOCK)[: len(cosine)])
            if len(near) > k:
                least = max(least, np.partition(cosine[near], -k)[-k])
        near = near[cosine[near] >= least - ROUNDING]
        cosine = np.round(cosine[near], 6)
        best = np.argsort(-cosine, kind="stable")[:k]
        best = best[cosine[best] > 0]
        return near[best], cosine[best]

    def toxic_votes(self, places: np.ndarray, cosines: np.ndarray) -> float:
        """Share of toxic votes. Near examples count more, and a vote at the base rate is added."""
        votes = cosines / (1.1 - np.minimum(cosines, 1))
        return float((votes @ self.labels[places] + PRIOR_VOTES * self.base_rate) / (votes.sum() + PRIOR_VOTES))

    def all_neighbours(self, texts: list[bytes], k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The k nearest examples of each text and their cosines."""
        vectors = [self.vector(text) for text in texts]
        return (self.neighbours(*vector, k, parts) for vector, parts in zip(vectors, self.common_parts(vectors)))

    def own_votes(self, texts: list[bytes]) -> list[float]:
        """Toxic votes for examples from all others: the nearest, which is the example itself, has none."""
        return [self.toxic_votes(places[1:], cosines[1:]) for places, cosines in self.all_neighbours(texts, NEIGHBOURS + 1)]

    def score(self, places: np.ndarray, cosines: np.ndarray) -> tuple[float, list[dict]]:
        """Calibrated share of toxic votes of a text's neighbours, and the nearest of them."""
        if not len(places):
            return self.base_rate, []
        level = np.searchsorted(self.votes, self.toxic_votes(places, cosines), side="right") - 1
        evidence = [
            {"id": str(self.ids[p]), "cosine": float(c), "toxic": int(self.labels[p])}
            for p, c in zip(places[:EVIDENCE], cosines)
        ]
        return float(self.rates[max(0, level)]), evidence


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each term of a slice, the number of examples that hold it."""
    for batch in batches:
        for part in slices(batch, "text"):
            held = Counter(term for text in part.column("text").to_pylist() for term in term_counts(text))
            yield pa.RecordBatch.from_pydict({"term": list(held), "examples": list(held.values())})


def rising_rates(votes: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rate of label 1 as a rising step function of the votes: where each step begins, and its rate."""
    steps: list[list[float]] = []
    for vote, label in sorted(zip(votes, labels)):
        steps.append([vote, label, 1])
        while len(steps) > 1 and steps[-2][1] * steps[-1][2] >= steps[-1][1] * steps[-2][2]:
            _, toxic, size = steps.pop()
            steps[-1][1] += toxic
            steps[-1][2] += size
    return np.array([s[0] for s in steps]), np.array([s[1] / s[2] for s in steps])


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Build the index of labelled examples.

    ``label`` is 1 for toxic and 0 for other texts; rows with another or no
    label are left out. About ``max_examples`` labelled rows are used at most,
    picked by a hash of their id, which bounds the model that every task
    receives. Each of them and all their terms are in the index.
    """
    known = examples_of(documents, labels.where(F.col(label).isin(0, 1)), id, text, label, max_examples)
    sizes = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    toxic, total = sizes.get(1, 0), sum(sizes.values())
    counted = (
        known.select("text").mapInArrow(count_terms, "term string, examples long").groupBy("term").agg(F.sum("examples").alias("examples"))
    )
    counted = counted.toArrow().sort_by([("examples", "descending"), ("term", "ascending")])
    terms = {term: i for i, term in enumerate(counted["term"].to_pylist())}
    rarity = np.log((1 + total) / (1 + counted["examples"].to_numpy())) + 1
    empty = ToxicityModel(terms, rarity, float(np.log(1 + total) + 1), *[np.zeros(0)] * 7, toxic / max(1, total), *[np.zeros(0)] * 2)
    shared = documents.sparkSession.sparkContext.broadcast(empty)

    def vectors(texts: list[bytes]):
        made = [shared.value.vector(t) for t in texts]
        return [v[0] for v in made], [v[1] for v in made], [int(t[np.argmax(w)]) if len(t) else -1 for t, w in made]

    rows = map_texts(known, "text", lambda: vectors, "terms array<int>, weights array<float>, strongest int")
    model = indexed(empty, rows.toArrow().sort_by([(c, "ascending") for c in ("strongest", "label", "id")]))
    shared.destroy()
    if not total:
        return model
    shared_index = documents.sparkSession.sparkContext.broadcast(model)
    scored = map_texts(known, "text", lambda: lambda texts: [shared_index.value.own_votes(texts)], "votes double")
    scored = scored.select("votes", "label").toArrow()
    shared_index.destroy()
    votes, rates = rising_rates(scored["votes"].to_numpy(), scored["label"].to_numpy())
    return replace(model, votes=votes, rates=rates)


def indexed(model: ToxicityModel, rows: pa.Table) -> ToxicityModel:
    """The model with these examples, ordered by block and term, and each block's largest weights."""
    common = int(np.sum(model.rarity < np.log(1 / COMMON_SHARE) + 1))
    terms, blocks = len(model.terms) - common, -(-len(rows) // BLOCK)
    held = rows["terms"].combine_chunks()
    example = np.repeat(np.arange(len(rows)), pc.list_value_length(held).to_numpy(zero_copy_only=False))
    term = held.flatten().to_numpy().astype(np.int64)
    weight = rows["weights"].combine_chunks().flatten().to_numpy()
    dense = np.zeros((common, len(rows)), np.float32)
    often = term < common
    dense[term[often], example[often]] = weight[often]
    example, term, weight = example[~often], term[~often] - common, weight[~often]
    cell = example // BLOCK * terms + term
    order = np.argsort(cell, kind="stable")
    largest = np.zeros((terms, blocks), np.float32)
    np.maximum.at(largest, (term, example // BLOCK), weight)
    return replace(
        model,
        labels=rows["label"].to_numpy().astype(float),
        ids=rows["id"].to_pylist(),
        common=dense,
        starts=np.searchsorted(cell[order], np.arange(blocks * terms + 1)).astype(np.int32),
        places=example[order],
        weights=weight[order].astype(float),
        largest=largest,
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, id: str = "doc_id", text: str = "text", threshold: float = 0.7
) -> DataFrame:
    """Score every text from 0 to 1 and mark those that reach the threshold.

    Returns the id, ``score``, ``predicted`` (1 or 0) and ``evidence``, the
    nearest labelled examples. A text without a known term, a null or empty
    one too, gets the base rate of the examples and no evidence.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def make():
        known = shared.value

        def score(texts: list[bytes]):
            made = [known.score(*near) for near in known.all_neighbours(texts, NEIGHBOURS)]
            return [m[0] for m in made], [m[1] for m in made]

        return score

    evidence = "evidence array<struct<id:string,cosine:double,toxic:int>>"
    scored = map_texts(documents.select(id, text), text, make, f"score double, {evidence}")
    return scored.select(id, "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "evidence")
