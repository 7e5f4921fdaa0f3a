"""Labelled property graph held as two DataFrames."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Graph:
    """``vertices(node_id, label, ...properties)`` and ``edges(edge_id, src, dst, rel)``."""

    vertices: DataFrame
    edges: DataFrame

    def nodes(self, label: str) -> DataFrame:
        return self.vertices.where(F.col("label") == label)

    def ids(self, label: str) -> DataFrame:
        return self.nodes(label).select(F.col("node_id").alias("_id"))

    def rel(self, rel: str, src_label: str | None = None, dst_label: str | None = None) -> DataFrame:
        """Edges of one type as ``(edge_id, src, dst)``, optionally keeping only
        those whose endpoints carry the given labels."""
        e = self.edges.where(F.col("rel") == rel).select("edge_id", "src", "dst")
        if src_label is not None:
            e = e.join(self.ids(src_label), F.col("src") == F.col("_id"), "left_semi")
        if dst_label is not None:
            e = e.join(self.ids(dst_label), F.col("dst") == F.col("_id"), "left_semi")
        return e

    def adjacency(self) -> DataFrame:
        """Every edge in both directions as ``(node, nbr, edge_id)``; a loop
        appears once."""
        fwd = self.edges.select(F.col("src").alias("node"), F.col("dst").alias("nbr"), "edge_id")
        back = self.edges.where(F.col("src") != F.col("dst")).select(
            F.col("dst").alias("node"), F.col("src").alias("nbr"), "edge_id"
        )
        return fwd.unionByName(back)


def graph_load(vertices: DataFrame, edges: DataFrame) -> Graph:
    """Build the graph from vertex and edge tables."""
    return Graph(
        vertices.select("node_id", "label", *[c for c in vertices.columns if c not in ("node_id", "label")]),
        edges.select("edge_id", "src", "dst", "rel"),
    )
