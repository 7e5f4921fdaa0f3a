"""Approximate nearest neighbours through a few random projections.

Normally distributed projections keep distances: a squared projected distance,
divided by the squared true one, follows a chi-square law. A kd-tree over the
projected vectors cuts the table into cells. Each query goes to the cell it lies
in, then to every other cell that can still hold a neighbour, and compares
projected neighbours in full from the nearest on, until the chi-square test says
that a nearer vector would have been met before.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.runtime import cut_lineage

PROJECTIONS = 12
CONFIDENCE = 0.97
SAMPLE = 20_000
LEAST_CELLS = 16
CELL_ROWS = 1 << 17
QUERIES_AT_ONCE = 32
FIRST_GROUP = 512


def chi_square_quantile(share: float, degrees: int) -> float:
    """The value below which ``share`` of a chi-square variable with an even number of degrees lies."""
    low, high = 0.0, 100.0 * degrees
    for _ in range(80):
        middle = (low + high) / 2
        above = math.exp(-middle / 2) * sum((middle / 2) ** i / math.factorial(i) for i in range(degrees // 2))
        low, high = (middle, high) if 1 - above < share else (low, middle)
    return high


@dataclass(frozen=True)
class ProjectedTree:
    """Random directions, and a complete kd-tree over vectors projected on them.

    Node ``i`` sends vectors whose coordinate ``axis[i]`` exceeds ``cut[i]`` to
    node ``2i + 2`` and all others to ``2i + 1``. ``low`` and ``high`` are the
    corners of the cells.
    """

    directions: np.ndarray
    axis: np.ndarray
    cut: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def cells(self, projected: np.ndarray) -> np.ndarray:
        node = np.zeros(len(projected), np.int64)
        while len(node) and node[0] < len(self.axis):
            right = projected[np.arange(len(node)), self.axis[node]] > self.cut[node]
            node = 2 * node + 1 + right
        return node - len(self.axis)

    def within(self, projected: np.ndarray, reach: np.ndarray) -> list[np.ndarray]:
        """For each point, the cells at a squared distance of ``reach`` at most."""
        found = []
        for point, limit in zip(projected, reach):
            gap = np.maximum(0, np.maximum(self.low - point, point - self.high))
            found.append(np.flatnonzero((gap**2).sum(axis=1) <= limit))
        return found


def fit_tree(sample: np.ndarray, directions: np.ndarray, levels: int) -> ProjectedTree:
    """Cut the sample at the median of its widest coordinate, ``levels`` times over."""
    inner, width = (1 << levels) - 1, directions.shape[1]
    axis, cut = np.zeros(inner, np.int64), np.zeros(inner)
    parts = [sample @ directions]
    low, high = [np.full(width, -np.inf)], [np.full(width, np.inf)]
    for node in range(inner):
        part = parts[node]
        if len(part):
            axis[node] = np.argmax(part.max(axis=0) - part.min(axis=0))
            cut[node] = np.median(part[:, axis[node]])
        right = part[:, axis[node]] > cut[node]
        parts += [part[~right], part[right]]
        for side in (high, low):
            low.append(low[node].copy())
            high.append(high[node].copy())
            side[-1][axis[node]] = cut[node]
    return ProjectedTree(directions, axis, cut, np.array(low[inner:]), np.array(high[inner:]))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


class Cell:
    """The vectors of one cell, ready for searches."""

    def __init__(self, rows: pa.Table, tree: ProjectedTree):
        self.ids = rows["id"].combine_chunks()
        self.rank = np.empty(len(rows), np.int64)
        self.rank[pc.sort_indices(self.ids).to_numpy()] = np.arange(len(rows))
        self.vectors = matrix(rows["vector"].combine_chunks(), len(tree.directions))
        self.projected = self.vectors @ tree.directions
        self.lengths = (self.projected**2).sum(axis=1)

    def search(self, id, query: np.ndarray, near: np.ndarray, known: float, k: int, stretch: float):
        """Places and squared distances of the k nearest vectors, from their squared projected distances.

        ``known`` is a squared distance within which k vectors lie already.
        """
        own = pc.index(self.ids, pa.scalar(id, self.ids.type)).as_py()
        met = np.flatnonzero(near <= known * stretch + 1e-9)
        order = met[np.argsort(near[met], kind="stable")]
        places, squares = np.zeros(0, np.int64), np.zeros(0)
        start, size = 0, FIRST_GROUP
        while start < len(order) and near[order[start]] <= known * stretch + 1e-9:
            group = order[start : start + size]
            start, size = start + size, 2 * size
            if own >= 0:
                group = group[pc.not_equal(self.ids.take(pa.array(group)), id).fill_null(True).to_numpy(zero_copy_only=False)]
            exact = ((self.vectors[group].astype(np.float64) - query) ** 2).sum(axis=1)
            places, squares = np.append(places, group), np.append(squares, exact)
            best = np.lexsort((self.rank[places], squares))[:k]
            places, squares = places[best], squares[best]
            if len(squares) == k:
                known = min(known, squares[-1])
        return places, squares


def usable_vectors(rows: DataFrame, id: str, vector: str) -> DataFrame:
    """``id`` and ``vector`` of the rows that can be compared: finite numbers, not all zero."""
    numbers = rows.select(F.col(id).alias("id"), F.col(vector).alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return numbers.where(finite & F.exists("vector", lambda x: x != 0))


def visit_cells(points: DataFrame, asked: DataFrame, tree: ProjectedTree, k: int, stretch: float) -> DataFrame:
    """The k nearest points of each cell for every query sent to it, as ``query``, ``id`` and ``square``.

    A task reads the points of a cell first and keeps them, then the queries
    pass by in small groups.
    """
    shared = points.sparkSession.sparkContext.broadcast(tree)
    kind = points.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held, cell = None, [], None
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in ("cell", "part", "asks")], axis=1)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for start, stop in zip([0, *cuts], [*cuts, len(keys)]):
                here, rows = tuple(keys[start, :2]), batch.slice(start, stop - start)
                if here != at:
                    at, held, cell = here, [], None
                if not keys[start, 2]:
                    held.append(rows.select(["id", "vector"]))
                elif held:
                    cell = cell or Cell(pa.Table.from_batches(held), shared.value)
                    yield from answers(cell, rows)

    def answers(cell: Cell, rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(rows), QUERIES_AT_ONCE):
            some = rows.slice(start, QUERIES_AT_ONCE)
            queries = matrix(some.column("vector"), cell.vectors.shape[1]).astype(np.float64)
            projected = queries @ shared.value.directions
            near = (projected**2).sum(axis=1)[:, None] - 2 * projected @ cell.projected.T + cell.lengths
            known = some.column("known").to_numpy(zero_copy_only=False)
            ids = some.column("id").to_pylist()
            found = [cell.search(*one, k, stretch) for one in zip(ids, queries, near, known)]
            places = np.concatenate([f[0] for f in found])
            asking = np.repeat(np.arange(len(some)), [len(f[0]) for f in found])
            columns = [some.column("id").take(pa.array(asking)), cell.ids.take(pa.array(places))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(np.concatenate([f[1] for f in found]))], ["query", "id", "square"])

    columns = ["cell", "part", "asks", "known", "id", "vector"]
    both = points.withColumns({"asks": F.lit(0), "known": F.lit(0.0)}).select(columns).union(
        asked.withColumn("asks", F.lit(1)).select(columns)
    )
    dealt = both.repartition("cell", "part").sortWithinPartitions("cell", "part", "asks")
    return dealt.mapInArrow(run, f"query {kind}, id {kind}, square double")


def nearest_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    id: str = "vec_id",
    vector: str = "embedding",
    k: int = 10,
    projections: int = PROJECTIONS,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """The k nearest rows of each query by Euclidean distance, its own id left out.

    A true neighbour is found with a probability of ``confidence`` at least.
    ``projections`` must be even. The kd-tree is fitted on about ``SAMPLE``
    rows; every row is indexed. Cells beyond ``CELL_ROWS`` rows are cut into
    parts, so equal vectors may fill any share of the table.

    Returns ``query_id``, ``rank`` from 1, the neighbour's id and ``score``,
    the distance; equal distances go by id. Rows and queries take part if their
    vector holds finite numbers, not all zero, and has the most frequent length
    of the table. Repeated rows are neighbours each; of queries that share an
    id, the one with the smallest vector is answered. Without rows or queries
    the result is empty.
    """
    points = usable_vectors(rows, id, vector)
    widths = points.groupBy(F.size("vector").alias("width")).agg(F.count("*").alias("n"))
    common = widths.orderBy(F.desc("n"), "width").first()
    width, total = (common.width, common.n) if common else (1, 0)
    points = points.where(F.size("vector") == width)
    share = round(1_000_000 * min(1.0, SAMPLE / max(1, total)))
    sample = points.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share).select("vector").toArrow()
    levels = max(LEAST_CELLS, 2 * total // CELL_ROWS).bit_length() - 1
    directions = np.random.default_rng(13).standard_normal((width, projections))
    tree = fit_tree(matrix(sample["vector"].combine_chunks(), width), directions, levels)
    stretch = chi_square_quantile(confidence, projections)
    shared = rows.sparkSession.sparkContext.broadcast(tree)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = shared.value.cells(matrix(batch.column("vector"), width) @ directions)
            yield batch.append_column("cell", pa.array(cells, pa.int32()))

    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            projected = matrix(batch.column("vector"), width) @ directions
            limits = batch.column("known").to_numpy(zero_copy_only=False) * stretch + 1e-9
            near = [c[c != home] for c, home in zip(shared.value.within(projected, limits), shared.value.cells(projected))]
            yield batch.append_column("cells", pa.array(near, pa.list_(pa.int32())))

    kinds = {f.name: f.dataType.simpleString() for f in points.schema}
    schema = f"id {kinds['id']}, vector {kinds['vector']}"
    placed = points.mapInArrow(place, f"{schema}, cell int")
    sizes = placed.groupBy("cell").agg(F.ceil(F.count("*") / CELL_ROWS).cast("int").alias("parts"))
    parts = np.ones(1 << levels, int)
    for row in sizes.collect():
        parts[row.cell] = row.parts
    count = F.get(F.array(*(F.lit(int(p)) for p in parts)), F.col("cell"))
    dealt = placed.withColumn("part", F.pmod(F.xxhash64("id"), count).cast("int"))
    copied = F.explode(F.sequence(F.lit(0), count - 1)).alias("part")

    asking = usable_vectors(queries, id, vector).where((F.size("vector") == width) & F.col("id").isNotNull())
    asking = asking.groupBy("id").agg(F.min("vector").alias("vector")).mapInArrow(place, f"{schema}, cell int")
    home = asking.select("*", F.lit(float("inf")).alias("known"), copied)
    first = cut_lineage(visit_cells(dealt, home, tree, k, stretch))
    by_nearness = Window.partitionBy("query").orderBy("square", "id")
    kth = first.withColumn("rank", F.row_number().over(by_nearness)).where(F.col("rank") == k)
    known = asking.join(kth.select(F.col("query").alias("id"), "square"), "id", "left")
    known = known.select("id", "vector", F.coalesce("square", F.lit(float("inf"))).alias("known"))
    sent = known.mapInArrow(reach, f"{schema}, known double, cells array<int>")
    others = sent.select("id", "vector", "known", F.explode("cells").alias("cell")).select("*", copied)
    found = first.union(visit_cells(dealt, others, tree, k, stretch))
    ranked = found.withColumn("rank", F.row_number().over(by_nearness)).where(F.col("rank") <= k)
    return ranked.select(F.col("query").alias("query_id"), "rank", F.col("id").alias(id), F.sqrt("square").alias("score"))
