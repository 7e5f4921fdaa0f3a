"""Graph patterns and paths on a Q&A graph: users ask questions, questions
are tagged, answers answer and comments comment on questions, and users
provide answers and write comments.

Patterns are joins of typed edge tables; pattern predicates ("has a comment
and no answer") are semi and anti joins. Paths are walked breadth-first as
rounds of joins, with each round's state checkpointed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.hashing import hash_bucket, seeded_hash
from tessera.operators.ranking import bucketed_row_number
from tessera.runtime import cut_lineage
from tessera.sources.graph import Graph

ROUNDS_PER_STORE = 4


def name_contains(c: str | Column, needle: str) -> Column:
    """Case-sensitive substring match that excludes the exact string."""
    c = F.col(c) if isinstance(c, str) else c
    return c.contains(needle) & (c != F.lit(needle))


def tagged_with_both(g: Graph, tag1: str, tag2: str) -> DataFrame:
    """Questions with a TAGGED edge to a tag named ``tag1`` and a different
    TAGGED edge to one named ``tag2``; parallel edges repeat the row."""
    tagged = g.rel("TAGGED", "Question")
    tags = g.nodes("Tag")

    def side(name: str, i: int) -> DataFrame:
        t = tags.where(F.col("name") == name).select(F.col("node_id").alias(f"tag{i}_id"))
        return tagged.join(t, tagged["dst"] == t[f"tag{i}_id"]).select(
            F.col("src").alias("question_id"), F.col("edge_id").alias(f"e{i}"), f"tag{i}_id"
        )

    pairs = side(tag1, 1).join(side(tag2, 2), "question_id").where(F.col("e1") != F.col("e2"))
    questions = g.nodes("Question").select(F.col("node_id").alias("question_id"), "title")
    return pairs.join(questions, "question_id").select("question_id", "title", "tag1_id", "tag2_id")


def _user_names(g: Graph) -> DataFrame:
    return g.nodes("User").select(F.col("node_id").alias("user_id"), F.col("display_name"))


def askers_commented_unanswered(g: Graph) -> DataFrame:
    """Distinct names of users who asked a question that has a comment and no answer."""
    commented = g.rel("COMMENTED_ON", "Comment", "Question").select(F.col("dst").alias("q"))
    answered = g.rel("ANSWERED", "Answer", "Question").select(F.col("dst").alias("q"))
    asked = g.rel("ASKED", "User", "Question").select(F.col("src").alias("user_id"), F.col("dst").alias("q"))
    qualifying = asked.join(commented, "q", "left_semi").join(answered, "q", "left_anti")
    return (
        qualifying.join(_user_names(g), "user_id")
        .select(F.col("display_name").alias("name"))
        .distinct()
    )


def _asked_tag_names(g: Graph) -> DataFrame:
    asked = g.rel("ASKED", "User", "Question").select(F.col("src").alias("user_id"), F.col("dst").alias("q"))
    tagged = g.rel("TAGGED", "Question", "Tag").select(F.col("src").alias("q"), F.col("dst").alias("tag_id"))
    tag_names = g.nodes("Tag").select(F.col("node_id").alias("tag_id"), F.col("name").alias("tag"))
    return asked.join(tagged, "q").join(tag_names, "tag_id").join(_user_names(g), "user_id")


def widest_tag_user(g: Graph, k: int = 1) -> DataFrame:
    """The user name(s) whose asked questions carry the most distinct tag
    names; users sharing a name are merged."""
    per_name = (
        _asked_tag_names(g)
        .select(F.col("display_name").alias("name"), "tag")
        .distinct()
        .groupBy("name")
        .agg(F.count("tag").alias("unique_tags"))
    )
    return per_name.orderBy(F.col("unique_tags").desc(), F.col("name").asc_nulls_last()).limit(k)


def most_viewed(g: Graph, k: int = 1) -> DataFrame:
    """Questions ranked by view count descending with nulls first."""
    return (
        g.nodes("Question")
        .orderBy(F.col("view_count").desc_nulls_first(), F.col("node_id").asc())
        .limit(k)
        .select(F.col("node_id").alias("question_id"), "title", "view_count")
    )


def askers_without_self_reply(g: Graph) -> DataFrame:
    """Distinct names of users with an own question they neither commented on nor answered."""
    asked = g.rel("ASKED", "User", "Question").select(F.col("src").alias("user_id"), F.col("dst").alias("q"))
    wrote = g.rel("COMMENTED", "User", "Comment").select(F.col("src").alias("user_id"), F.col("dst").alias("c"))
    on = g.rel("COMMENTED_ON", "Comment", "Question").select(F.col("src").alias("c"), F.col("dst").alias("q"))
    provided = g.rel("PROVIDED", "User", "Answer").select(F.col("src").alias("user_id"), F.col("dst").alias("a"))
    answers = g.rel("ANSWERED", "Answer", "Question").select(F.col("src").alias("a"), F.col("dst").alias("q"))
    self_commented = wrote.join(on, "c").select("user_id", "q")
    self_answered = provided.join(answers, "a").select("user_id", "q")
    qualifying = (
        asked.join(self_commented, ["user_id", "q"], "left_anti")
        .join(self_answered, ["user_id", "q"], "left_anti")
        .select("user_id").distinct()
    )
    return qualifying.join(_user_names(g), "user_id").select(F.col("display_name").alias("name")).distinct()


def heavily_commented(g: Graph, min_comments: int = 10) -> DataFrame:
    """Per question title: distinct comments and the tag name of every
    (comment edge, tag edge) match; titles with fewer comments are dropped
    before any tag list is gathered."""
    on = g.rel("COMMENTED_ON", "Comment", "Question").select(F.col("src").alias("c"), F.col("dst").alias("q"))
    tagged = g.rel("TAGGED", "Question", "Tag").select(F.col("src").alias("q"), F.col("dst").alias("tag_id"))
    titles = g.nodes("Question").select(F.col("node_id").alias("q"), "title")
    tag_names = g.nodes("Tag").select(F.col("node_id").alias("tag_id"), F.col("name").alias("tag"))
    matches = on.join(tagged, "q").join(titles, "q").join(tag_names, "tag_id").select("title", "c", "tag")
    heavy = (
        matches.select("title", "c").distinct().groupBy("title").agg(F.count(F.lit(1)).alias("comments"))
        .where(F.col("comments") >= min_comments)
    )
    tags = (
        matches.join(heavy.select("title"), matches["title"].eqNullSafe(heavy["title"]), "left_semi")
        .groupBy("title").agg(F.sort_array(F.collect_list("tag")).alias("tags"))
    )
    return heavy.join(tags, heavy["title"].eqNullSafe(tags["title"])).select(
        heavy["title"], "comments", "tags"
    )


def tag_cooccurrence(g: Graph, more_than: int = 10) -> DataFrame:
    """Tag name pairs (tag1 < tag2) shown together on more than ``more_than``
    distinct questions, most frequent first. Question tags are made distinct
    first, so pairs are generated from each question's own short tag list."""
    tagged = g.rel("TAGGED", "Question", "Tag").select(F.col("src").alias("q"), F.col("dst").alias("tag_id"))
    tag_names = g.nodes("Tag").select(F.col("node_id").alias("tag_id"), F.col("name").alias("tag"))
    qt = tagged.join(tag_names, "tag_id").select("q", "tag").where(F.col("tag").isNotNull()).distinct()
    a, b = qt.alias("a"), qt.alias("b")
    pairs = a.join(b, (F.col("a.q") == F.col("b.q")) & (F.col("a.tag") < F.col("b.tag"))).select(
        F.col("a.tag").alias("tag1"), F.col("b.tag").alias("tag2")
    )
    return (
        pairs.groupBy("tag1", "tag2").agg(F.count(F.lit(1)).alias("shown_together"))
        .where(F.col("shown_together") > more_than)
        .orderBy(F.col("shown_together").desc(), "tag1", "tag2")
    )


def users_in_all_roles(g: Graph) -> DataFrame:
    """Users with at least one ASKED, one PROVIDED and one COMMENTED edge."""
    users = g.nodes("User").select(F.col("node_id").alias("user_id"), "display_name")
    for rel, dst in (("ASKED", "Question"), ("PROVIDED", "Answer"), ("COMMENTED", "Comment")):
        e = g.rel(rel, None, dst).select(F.col("src").alias("user_id"))
        users = users.join(e, "user_id", "left_semi")
    return users


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def distances_to(adj: DataFrame, sources: DataFrame, max_depth: int) -> DataFrame:
    """Undirected hop distance ``(node, dist)`` from the nearest source, up to
    ``max_depth``. Multi-source breadth-first search, one join per level.

    In an undirected graph the neighbours of level d lie on levels d - 1, d
    or d + 1, so each round is checked against the last two levels only and
    its cost follows the frontier, not everything visited so far.
    """
    cur = cut_lineage(sources.select("node").distinct())
    prev = cur.limit(0)
    levels = [cur.withColumn("dist", F.lit(0))]
    for depth in range(1, max_depth + 1):
        step = cur.join(adj, "node").select(F.col("nbr").alias("node")).distinct()
        new = cut_lineage(step.join(cur, "node", "left_anti").join(prev, "node", "left_anti"))
        if new.isEmpty():
            break
        levels.append(new.withColumn("dist", F.lit(depth)))
        prev, cur = cur, new
    return _union_all(levels)


def bounded_paths(g: Graph, endpoints: DataFrame, min_len: int = 1, max_len: int = 5) -> DataFrame:
    """Every walk of ``min_len``..``max_len`` edges between endpoint nodes that
    never reuses an edge, in both orientations, as ``nodes, edges, length``.

    Walks are extended one edge per round. A walk at node v with r edges left
    survives only if an endpoint lies within r hops of v, so the state holds
    only prefixes that can still finish. Each round is checkpointed.
    """
    adj = g.adjacency()
    ends = endpoints.select(F.col("node_id").alias("node")).distinct()
    dist = distances_to(adj, ends, max_len - 1)
    adj_d = adj.join(dist.select(F.col("node").alias("nbr"), F.col("dist").alias("nbr_dist")), "nbr")
    walks = cut_lineage(ends.select(
        "node", F.array("node").alias("nodes"), F.array().cast("array<bigint>").alias("edges")))
    results = []
    for length in range(1, max_len + 1):
        left = max_len - length
        step = (
            walks.join(adj_d, "node")
            .where((F.col("nbr_dist") <= left) & ~F.array_contains("edges", F.col("edge_id")))
            .select(
                F.col("nbr").alias("node"),
                F.concat("nodes", F.array("nbr")).alias("nodes"),
                F.concat("edges", F.array("edge_id")).alias("edges"),
                (F.col("nbr_dist") == 0).alias("at_end"),
            )
        )
        if left == 0:
            # Every surviving walk ends on an endpoint; nothing is extended further.
            results.append(step.select("nodes", "edges", F.lit(length).alias("length")))
            break
        walks = cut_lineage(step)
        if length >= min_len:
            results.append(walks.where("at_end").select("nodes", "edges", F.lit(length).alias("length")))
        if walks.isEmpty():
            break
    return _union_all(results)


def shortest_path_lengths(g: Graph, endpoints: DataFrame) -> DataFrame:
    """Undirected hop distance for every endpoint pair ``id1 < id2`` that is
    connected, with no depth limit.

    All endpoints search breadth-first together. They are numbered in sets of 64,
    and a row tells which of one set reach a node in this round, as the bits of a
    number. Each round is checked against the last two levels only (see
    ``distances_to``). The search stops when no endpoint reaches a further node or
    when every pair has been reached.
    """
    adj = g.adjacency()
    src = endpoints.select(F.col("node_id").alias("source")).distinct().withColumn("_h", seeded_hash(1, "source"))
    numbered = bucketed_row_number(src, [], hash_bucket(F.col("_h"), 16), [F.col("_h"), F.col("source")], "n")
    src = cut_lineage(numbered.select("source", F.expr("n div 64").alias("set"), F.expr("shiftleft(1L, cast(n % 64 AS int))").alias("bit")))
    targets = src.select(F.col("source").alias("node"))
    n_src = src.count()
    want_pairs = n_src * (n_src - 1) // 2
    cur = cut_lineage(src.select("set", F.col("source").alias("node"), F.col("bit").alias("bits")))
    prev = cur.limit(0)
    hits: list[DataFrame] = []
    found, depth = 0, 0
    while found < want_pairs:
        depth += 1
        step = cur.join(adj, "node").groupBy("set", F.col("nbr").alias("node")).agg(F.bit_or("bits").alias("bits"))
        seen = cur.unionByName(prev).groupBy("set", "node").agg(F.bit_or("bits").alias("seen"))
        fresh = F.col("bits").bitwiseAND(F.bitwise_not(F.coalesce("seen", F.lit(0))))
        new = cut_lineage(step.join(seen, ["set", "node"], "left").select("set", "node", fresh.alias("bits")).where("bits <> 0"))
        if new.isEmpty():
            break
        hit = cut_lineage(
            new.join(targets, "node", "left_semi").join(src, "set")
            .where((F.col("bits").bitwiseAND(F.col("bit")) != 0) & (F.col("source") < F.col("node")))
            .select(F.col("source").alias("id1"), F.col("node").alias("id2"),
                    F.lit(depth).alias("path_length"))
        )
        found += hit.count()
        hits.append(hit)
        prev, cur = cur, new
    if not hits:
        return src.limit(0).select(F.col("source").alias("id1"), F.col("source").alias("id2"),
                                   F.lit(0).alias("path_length"))
    return _union_all(hits)


def experts(g: Graph, damping: float = 0.85, tolerance: float = 1e-10) -> DataFrame:
    """Rank every user by who relies on their answers.

    One user relies on another whose answer stands on a question they asked. Each
    user hands ``damping`` of their rank on, in equal parts to all they rely on;
    what is left, and the rank of users who rely on nobody, goes to all users
    alike. That common part only scales the ranks, so it is left out of the
    rounds and the ranks are made to sum to 1 in the end. A few rounds run
    between two stored tables, until all ranks together move less than
    ``tolerance`` of their sum.
    """
    rel = lambda name, src, dst: g.edges.where(F.col("rel") == name).select(F.col("src").alias(src), F.col("dst").alias(dst))
    ids = lambda label, name: g.nodes(label).select(F.col("node_id").alias(name))
    asked = rel("ASKED", "reader", "question").join(ids("Question", "question"), "question").join(ids("User", "reader"), "reader")
    answered = rel("ANSWERED", "answer", "question").join(ids("Answer", "answer"), "answer")
    provided = rel("PROVIDED", "expert", "answer").join(ids("User", "expert"), "expert")
    pairs = asked.join(answered, "question").join(provided, "answer").where("reader <> expert").select("reader", "expert").distinct()
    relies = cut_lineage(pairs)
    parts = relies.groupBy("reader").agg((F.lit(damping) / F.count("*")).alias("part"))
    relies = cut_lineage(relies.join(parts, "reader"))
    users = g.nodes("User").select(F.col("node_id").alias("user_id"), "display_name")
    flow = relies.select(F.col("reader").alias("user_id"), F.lit(1.0).alias("rank")).distinct()
    while True:
        before = flow
        for _ in range(ROUNDS_PER_STORE):
            last = flow
            received = relies.join(last, relies["reader"] == last["user_id"]).groupBy("expert").agg(F.sum(F.col("rank") * F.col("part")).alias("received"))
            flow = before.select("user_id").join(received, F.col("user_id") == F.col("expert"), "left").select(
                "user_id", (1 + F.coalesce("received", F.lit(0.0))).alias("rank")
            )
        flow = cut_lineage(flow)
        moved = flow.join(before.withColumnRenamed("rank", "old"), "user_id").agg(F.sum(F.abs(F.col("rank") - F.col("old"))), F.sum("rank")).first()
        if not moved[1] or moved[0] <= tolerance * moved[1]:
            break
    last = relies.join(flow, relies["reader"] == flow["user_id"])
    received = last.groupBy("expert").agg(F.sum(F.col("rank") * F.col("part")).alias("received"), F.count("*").alias("relied_on_by"))
    ranked = cut_lineage(
        users.join(received, F.col("user_id") == F.col("expert"), "left").select(
            "user_id", "display_name", F.coalesce("relied_on_by", F.lit(0)).alias("relied_on_by"), (1 + F.coalesce("received", F.lit(0.0))).alias("rank")
        )
    )
    total = ranked.agg(F.sum("rank")).first()[0] or 1.0
    return ranked.withColumn("rank", F.col("rank") / total)
