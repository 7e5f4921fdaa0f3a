"""Numbers of short paths between target nodes, found without listing a path.

A path may visit a node again but never uses an edge twice. The paths of k edges
from u that begin with an edge to v are all those of k - 1 edges from v, less the
ones that use that same edge later on. Those can be counted from a few numbers of
u, of v, and of the edges between them: a later use needs a way back to the edge,
and within five edges such a way is a parallel edge, a loop, a triangle or a
square. All edges between the same two nodes have equal counts, so the work
follows the pairs of neighbours, however many paths lead through a busy node.

Numbers of a node: ``target`` (1 or 0), ``loops``, ``p1`` to ``p4`` (paths of so
many edges to a target), and closed walks: ``twins`` (out and back over two
parallel edges), ``target_twins`` and ``loop_twins`` (the same, times the target
or loops at the far end) and ``rounds`` (triangles, both ways round). Numbers of a
pair: ``edges``, ``bridges`` (ways over a third node), ``target_bridges`` and
``loop_bridges``, and ``long_bridges`` (ways over two other nodes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.runtime import cut_lineage
from tessera.sources.graph import Graph

LONGEST = 5


def repeats(k: int, u, v, pair):
    """Paths of ``k - 1`` edges from v to a target that use a given edge between u and v.

    The arguments are rows or struct columns. Terms are ordered by the number of
    edges walked before the given edge is used again.
    """
    at_u, at_v, loops = u["target"], v["target"], v["loops"]
    if k == 2:
        return at_u
    m = pair["edges"]
    others = m - 1
    straight_back = u[f"p{k - 2}"] - repeats(k - 1, v, u, pair)
    if k == 3:
        return straight_back + others * at_v + loops * at_u
    two_loops = loops * (loops - 1)
    if k == 4:
        after_one = others * (v["p1"] - 2 * at_u) + loops * (u["p1"] - at_v)
        after_two = at_v * (pair["bridges"] + others * (loops + u["loops"])) + at_u * (v["twins"] + two_loops - 2 * others)
        return straight_back + after_one + after_two
    after_one = (
        others * (v["p2"] - 2 * (u["p1"] - at_v) - 2 * (m - 2) * at_v - 2 * loops * at_u)
        + loops * (u["p2"] - (v["p1"] - at_u) - others * at_u - u["loops"] * at_v - others * at_v)
    )
    after_two = (
        pair["bridges"] * (v["p1"] - at_u) - pair["target_bridges"]
        + loops * others * (v["p1"] - 2 * at_u - at_v)
        + others * u["loops"] * (v["p1"] - 2 * at_u)
        + (u["p1"] - at_v) * (v["twins"] - m * others + two_loops)
        + others * (m - 2) * (u["p1"] - 3 * at_v)
    )
    closed = (
        v["rounds"] - 2 * pair["bridges"] + v["loop_twins"] - 2 * others * u["loops"]
        + 2 * loops * (v["twins"] - 2 * others) + two_loops * (loops - 2)
    )
    across = (
        others * (two_loops + loops * u["loops"] + u["loops"] * (u["loops"] - 1) + (m - 2) * (m - 3))
        + others * (u["twins"] + v["twins"] - 2 * m * others)
        + pair["bridges"] * (loops + u["loops"]) + pair["loop_bridges"] + pair["long_bridges"]
    )
    return straight_back + after_one + after_two + at_u * closed + at_u * at_v * across


def loop_repeats(k: int, v):
    """Paths of ``k - 1`` edges from v to a target that use a given loop at v."""
    at_v = v["target"]
    if k == 2:
        return at_v
    others = v["loops"] - 1
    straight_on = v[f"p{k - 2}"] - loop_repeats(k - 1, v)
    if k == 3:
        return straight_on + others * at_v
    two_others = others * (others - 1)
    if k == 4:
        return straight_on + others * (v["p1"] - 2 * at_v) + at_v * (v["twins"] + two_others)
    after_one = others * (v["p2"] - 2 * (v["p1"] - at_v) - 2 * (others - 1) * at_v)
    after_two = v["twins"] * (v["p1"] - at_v) - 2 * v["target_twins"] + two_others * (v["p1"] - 3 * at_v)
    closed = v["rounds"] + v["loop_twins"] + 2 * others * v["twins"] + two_others * (others - 2)
    return straight_on + after_one + after_two + at_v * closed


def neighbours(g: Graph) -> tuple[DataFrame, DataFrame]:
    """All pairs of linked nodes ``(u, v, edges)``, both ways round, and ``(node, loops)``."""
    ends = g.edges.where("src IS NOT NULL AND dst IS NOT NULL").select(F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v"))
    counted = cut_lineage(ends.groupBy("u", "v").agg(F.count("*").alias("edges")))
    there = counted.where("u <> v")
    loops = counted.where("u = v").select(F.col("u").alias("node"), F.col("edges").alias("loops"))
    return there.unionByName(there.select(F.col("v").alias("u"), F.col("u").alias("v"), "edges")), loops


def bridges(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Ways between neighbours over a third node, found from all triangles.

    Each triangle is found once, from its corner with the fewest neighbours, so
    that busy nodes don't pair up all their neighbours.
    """
    place = pairs.groupBy("u").agg(F.struct(F.count("*").alias("neighbours"), F.col("u").alias("id")).alias("place"))
    upward = (
        pairs.join(place, "u").withColumnRenamed("place", "low")
        .join(place.withColumnRenamed("u", "v"), "v").withColumnRenamed("place", "high")
        .where("low < high").select("u", "v", "high", "edges")
    )
    upward = cut_lineage(upward)
    first = upward.select(F.col("u").alias("a"), F.col("v").alias("b"), F.col("high").alias("b_place"), F.col("edges").alias("ab"))
    second = upward.select(F.col("u").alias("a"), F.col("v").alias("c"), F.col("high").alias("c_place"), F.col("edges").alias("ac"))
    third = upward.select(F.col("u").alias("b"), F.col("v").alias("c"), F.col("edges").alias("bc"))
    triangles = first.join(second, "a").where("b_place < c_place").join(third, ["b", "c"])
    over = [("a", "b", "c", "ac * bc"), ("a", "c", "b", "ab * bc"), ("b", "c", "a", "ab * ac")]
    ways = [F.expr(f"struct({u} AS u, {v} AS v, {z} AS node, {n} AS ways)") for x, y, z, n in over for u, v in ((x, y), (y, x))]
    found = triangles.select(F.explode(F.array(*ways)).alias("way")).select("way.*").join(nodes.select("node", "target", "loops"), "node")
    return found.groupBy("u", "v").agg(
        F.sum("ways").alias("bridges"),
        F.sum(F.col("ways") * F.col("target")).alias("target_bridges"),
        F.sum(F.col("ways") * F.col("loops")).alias("loop_bridges"),
    )


def long_bridges(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Ways over two other nodes between neighbours that are both targets."""
    targets = nodes.where("target = 1").select("node")
    close = pairs.join(targets.withColumnRenamed("node", "u"), "u", "left_semi").join(targets.withColumnRenamed("node", "v"), "v", "left_semi")
    from_u = pairs.select("u", F.col("v").alias("w"), F.col("edges").alias("uw"))
    from_v = pairs.select(F.col("u").alias("v"), F.col("v").alias("z"), F.col("edges").alias("vz"))
    middle = pairs.select(F.col("u").alias("z"), F.col("v").alias("w"), F.col("edges").alias("zw"))
    squares = close.select("u", "v").join(from_u, "u").where("w <> v").join(from_v, "v").where("z <> u").join(middle, ["z", "w"])
    return squares.groupBy("u", "v").agg(F.sum(F.expr("uw * vz * zw")).alias("long_bridges"))


def path_counts(g: Graph, targets: DataFrame) -> DataFrame:
    """Paths of one to five edges from every target ``node_id`` to any target, itself included.

    Edges are walked either way and never twice in a path; a loop can be walked in
    one way only. Returns ``node_id, length, paths``, five rows for each different
    target, with 0 where there are no paths.
    """
    pairs, loops = neighbours(g)
    ends = targets.select(F.col("node_id").alias("node"), F.lit(1).alias("target"), F.lit(0).alias("loops"))
    known = ends.unionByName(pairs.select(F.col("u").alias("node"), F.lit(0).alias("target"), F.lit(0).alias("loops")))
    known = known.unionByName(loops.withColumn("target", F.lit(0)))
    nodes = cut_lineage(known.groupBy("node").agg(F.max("target").cast("long").alias("target"), F.max("loops").alias("loops")))

    pairs = pairs.join(bridges(pairs, nodes), ["u", "v"], "left").join(long_bridges(pairs, nodes), ["u", "v"], "left")
    pairs = cut_lineage(pairs.fillna(0))
    twins = F.col("edges") * (F.col("edges") - 1)
    far = nodes.select(F.col("node").alias("v"), "target", "loops")
    doubled = pairs.where("edges > 1").join(far, "v").groupBy(F.col("u").alias("node")).agg(
        F.sum(twins).alias("twins"), F.sum(twins * F.col("target")).alias("target_twins"), F.sum(twins * F.col("loops")).alias("loop_twins"))
    rounds = pairs.where("bridges > 0").groupBy(F.col("u").alias("node")).agg(F.sum(F.col("edges") * F.col("bridges")).alias("rounds"))
    nodes = nodes.join(doubled, "node", "left").join(rounds, "node", "left").fillna(0).withColumn("p0", F.col("target"))

    for k in range(1, LONGEST + 1):
        nodes = cut_lineage(nodes)
        row = F.struct(*[c for c in nodes.columns if c != "node"])
        starts = nodes.where("target = 1") if k == LONGEST else nodes
        linked = pairs.join(starts.select(F.col("node").alias("u"), row.alias("at_u")), "u").join(
            nodes.select(F.col("node").alias("v"), row.alias("at_v")), "v")
        onward = F.col(f"at_v.p{k - 1}")
        onward_loop = F.col(f"p{k - 1}")
        if k > 1:
            onward = onward - repeats(k, F.col("at_u"), F.col("at_v"), {c: F.col(c) for c in pairs.columns})
            onward_loop = onward_loop - loop_repeats(k, {c: F.col(c) for c in nodes.columns})
        sums = linked.groupBy(F.col("u").alias("node")).agg(F.sum(F.col("edges") * onward).alias("onward"))
        by_loop = F.when(F.col("loops") > 0, F.col("loops") * onward_loop).otherwise(0)
        nodes = starts.join(sums, "node", "left").withColumn(f"p{k}", F.coalesce("onward", F.lit(0)) + by_loop).drop("onward")

    lengths = F.array(*[F.struct(F.lit(k).alias("length"), F.col(f"p{k}").alias("paths")) for k in range(1, LONGEST + 1)])
    return nodes.select(F.col("node").alias("node_id"), F.explode(lengths).alias("found")).select("node_id", "found.length", "found.paths")
