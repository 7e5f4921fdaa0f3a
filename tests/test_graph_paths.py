"""Shortest tag paths against a plain breadth-first search in Python."""

from collections import defaultdict, deque

import pyarrow.parquet as pq
import pytest

from tessera.jobs.graph import tag_shortest_paths


def _brute_force(data_dir):
    nodes = pq.read_table(f"{data_dir}/qa_nodes.parquet").to_pylist()
    edges = pq.read_table(f"{data_dir}/qa_edges.parquet").to_pylist()
    adj = defaultdict(set)
    for e in edges:
        adj[e["src"]].add(e["dst"])
        adj[e["dst"]].add(e["src"])
    tags = {n["node_id"]: n["name"] for n in nodes
            if n["label"] == "Tag" and n["name"] is not None and "spark" in n["name"] and n["name"] != "spark"}
    out = set()
    for s in tags:
        dist = {s: 0}
        q = deque([s])
        while q:
            v = q.popleft()
            for w in adj[v]:
                if w not in dist:
                    dist[w] = dist[v] + 1
                    q.append(w)
        for t in tags:
            if s < t and t in dist:
                out.add((s, tags[s], t, tags[t], dist[t]))
    return out


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_tag_shortest_paths_equal_bfs(spark, data_root, dataset):
    data_dir = f"{data_root}/{dataset}"
    got = {tuple(r) for r in tag_shortest_paths(spark, data_dir).collect()}
    assert got == _brute_force(data_dir)
    assert len(got) > 0


def test_paths_between_more_than_one_set_of_endpoints(spark):
    """A made-up tree of 80 nodes, with a second edge between the first two and one node apart."""
    from types import SimpleNamespace

    from pyspark.sql import functions as F

    from tessera.operators.graph import shortest_path_lengths

    pairs = [(i, (i - 1) // 2) for i in range(1, 80)] + [(1, 0)]
    rows = [(a, b, e) for e, pair in enumerate(pairs) for a, b in (pair, pair[::-1])]
    graph = SimpleNamespace(adjacency=lambda: spark.createDataFrame(rows, "node long, nbr long, edge_id long"))
    ends = spark.range(80).union(spark.range(900, 901)).select(F.col("id").alias("node_id"))
    got = {(r.id1, r.id2): r.path_length for r in shortest_path_lengths(graph, ends).collect()}

    def apart(a, b):
        return 0 if a == b else 1 + apart(min(a, b), (max(a, b) - 1) // 2)

    assert got == {(a, b): apart(a, b) for a in range(80) for b in range(a + 1, 80)}
