"""Expert ranks against the solution of their equations."""

import numpy as np

from tessera.operators.graph import experts
from tessera.sources.graph import graph_load
from tessera.sources.tables import QA_NODES


def test_ranks_solve_their_equations(spark):
    # Invented users 0 to 29; question q is node 100 + q, its answers are nodes 1000 and up.
    rng = np.random.default_rng(6)
    kinds = [*((u, "User") for u in range(30)), *((100 + q, "Question") for q in range(40)), *((1000 + a, "Answer") for a in range(60))]
    nodes = [{f.name: None for f in QA_NODES} | {"node_id": n, "label": kind, "display_name": "same name" if kind == "User" else None} for n, kind in kinds]
    asked, answered, provided = rng.integers(0, 20, 40), rng.integers(0, 40, 60), rng.integers(5, 28, 60)
    edges = [*((int(u), 100 + q, "ASKED") for q, u in enumerate(asked)), *((1000 + a, 100 + int(q), "ANSWERED") for a, q in enumerate(answered))]
    edges += [*((int(u), 1000 + a, "PROVIDED") for a, u in enumerate(provided))]
    edges += [*edges[:30], (999, 100, "ASKED")]
    table = spark.createDataFrame([(i, *e) for i, e in enumerate(edges)], "edge_id long, src long, dst long, rel string")
    got = {r.user_id: r for r in experts(graph_load(spark.createDataFrame(nodes, QA_NODES), table)).collect()}
    relies = {(int(asked[q]), int(v)) for q, v in zip(answered, provided)} - {(u, u) for u in range(30)}
    share = np.zeros((30, 30))
    for reader, expert in relies:
        share[expert, reader] = 1
    share[:, share.sum(axis=0) == 0] = 1
    rank = np.linalg.solve(np.eye(30) - 0.85 * share / share.sum(axis=0), np.full(30, 0.15 / 30))
    assert np.allclose([got[u]["rank"] for u in range(30)], rank, atol=1e-9)
    assert [got[u].relied_on_by for u in range(30)] == [sum(v == u for _, v in relies) for u in range(30)]
    nobody = graph_load(spark.createDataFrame(nodes[:3], QA_NODES), table.limit(0))
    assert [round(r["rank"], 9) for r in experts(nobody).collect()] == [0.333333333] * 3
