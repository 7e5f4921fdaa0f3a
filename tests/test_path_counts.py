"""Path counts against listed paths, on many small graphs and on the tables."""

import random

import pytest

from tessera.jobs import graph as jobs
from tessera.operators.graph import bounded_paths
from tessera.operators.path_counts import path_counts
from tessera.sources.graph import graph_load
from tests.oracle import assert_same, duck_connection


def test_counts_equal_listed_paths(spark):
    """120 separate graphs with parallel edges, loops, triangles, squares and lone targets."""
    rng = random.Random(11)
    edges, targets = [], []
    for base in range(0, 1_200, 10):
        size = rng.randint(1, 5)
        for _ in range(rng.randint(0, 8)):
            edges.append((len(edges), base + rng.randrange(size), base + rng.randrange(size), "LINKED"))
        targets += [(base + n,) for n in range(size) if rng.random() < 0.6]
    nodes = spark.createDataFrame(targets, "node_id long").selectExpr("node_id", "'Comment' AS label")
    g = graph_load(nodes, spark.createDataFrame(edges, "edge_id long, src long, dst long, rel string"))
    listed = {(r.start, r.length): r["count"] for r in
              bounded_paths(g, nodes).selectExpr("nodes[0] AS start", "length").groupBy("start", "length").count().collect()}
    got = {(r.node_id, r.length): r.paths for r in path_counts(g, nodes).collect()}
    assert got == {(n, k): listed.get((n, k), 0) for (n,) in targets for k in range(1, 6)}
    assert max(got.values()) > 100


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_comment_path_counts(spark, data_root, dataset):
    data_dir = f"{data_root}/{dataset}"
    assert assert_same(jobs.comment_path_counts(spark, data_dir), duck_connection(data_dir), jobs.COMMENT_PATH_COUNTS_SQL) > 0
