"""Jobs over the Q&A property graph (``qa_nodes``, ``qa_edges``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import graph as G
from tessera.operators.path_counts import path_counts
from tessera.sources.graph import Graph, graph_load
from tessera.sources.tables import read_table


def load_graph(spark: SparkSession, data_dir: str) -> Graph:
    return graph_load(read_table(spark, data_dir, "qa_nodes"), read_table(spark, data_dir, "qa_edges"))


TAG1, TAG2 = "spark", "python"


def questions_tagged_both(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions tagged both 'spark' and 'python', with the two tag nodes."""
    return G.tagged_with_both(load_graph(spark, data_dir), TAG1, TAG2)


QUESTIONS_TAGGED_BOTH_SQL = """
SELECT q.node_id AS question_id, q.title, t1.node_id AS tag1_id, t2.node_id AS tag2_id
FROM qa_nodes q
JOIN qa_edges e1 ON e1.src = q.node_id AND e1.rel = 'TAGGED'
JOIN qa_nodes t1 ON t1.node_id = e1.dst AND t1.label = 'Tag' AND t1.name = 'spark'
JOIN qa_edges e2 ON e2.src = q.node_id AND e2.rel = 'TAGGED' AND e2.edge_id <> e1.edge_id
JOIN qa_nodes t2 ON t2.node_id = e2.dst AND t2.label = 'Tag' AND t2.name = 'python'
WHERE q.label = 'Question'
"""

# Typed edge views shared by the reference SQL below.
_TYPED = """
WITH lab AS (SELECT node_id, label FROM qa_nodes),
te AS (SELECT e.*, s.label AS sl, d.label AS dl FROM qa_edges e
       JOIN lab s ON s.node_id = e.src JOIN lab d ON d.node_id = e.dst)
"""


def askers_commented_unanswered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of users who asked a question with a comment and no answer."""
    return G.askers_commented_unanswered(load_graph(spark, data_dir))


ASKERS_COMMENTED_UNANSWERED_SQL = _TYPED + """
SELECT DISTINCT u.display_name AS name
FROM te a JOIN qa_nodes u ON u.node_id = a.src
WHERE a.rel = 'ASKED' AND a.sl = 'User' AND a.dl = 'Question'
  AND EXISTS (SELECT 1 FROM te c WHERE c.rel = 'COMMENTED_ON' AND c.sl = 'Comment' AND c.dst = a.dst)
  AND NOT EXISTS (SELECT 1 FROM te n WHERE n.rel = 'ANSWERED' AND n.sl = 'Answer' AND n.dst = a.dst)
"""


def widest_tag_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user name whose questions carry the most distinct tag names."""
    return G.widest_tag_user(load_graph(spark, data_dir))


WIDEST_TAG_USER_SQL = _TYPED + """
SELECT u.display_name AS name, count(DISTINCT t.name)::BIGINT AS unique_tags
FROM te a JOIN te tg ON tg.src = a.dst AND tg.rel = 'TAGGED' AND tg.dl = 'Tag'
JOIN qa_nodes u ON u.node_id = a.src JOIN qa_nodes t ON t.node_id = tg.dst
WHERE a.rel = 'ASKED' AND a.sl = 'User' AND a.dl = 'Question'
GROUP BY u.display_name ORDER BY unique_tags DESC, name ASC NULLS LAST LIMIT 1
"""


def most_viewed_question(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first question by view count descending, nulls first."""
    return G.most_viewed(load_graph(spark, data_dir))


MOST_VIEWED_QUESTION_SQL = """
SELECT node_id AS question_id, title, view_count FROM qa_nodes WHERE label = 'Question'
ORDER BY view_count DESC NULLS FIRST, node_id LIMIT 1
"""


def askers_without_self_reply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of users with an own question they neither commented on nor answered."""
    return G.askers_without_self_reply(load_graph(spark, data_dir))


ASKERS_WITHOUT_SELF_REPLY_SQL = _TYPED + """
SELECT DISTINCT u.display_name AS name
FROM te a JOIN qa_nodes u ON u.node_id = a.src
WHERE a.rel = 'ASKED' AND a.sl = 'User' AND a.dl = 'Question'
  AND NOT EXISTS (SELECT 1 FROM te w JOIN te o ON o.src = w.dst
                  WHERE w.rel = 'COMMENTED' AND w.sl = 'User' AND w.dl = 'Comment'
                    AND o.rel = 'COMMENTED_ON' AND o.dl = 'Question'
                    AND w.src = a.src AND o.dst = a.dst)
  AND NOT EXISTS (SELECT 1 FROM te p JOIN te n ON n.src = p.dst
                  WHERE p.rel = 'PROVIDED' AND p.sl = 'User' AND p.dl = 'Answer'
                    AND n.rel = 'ANSWERED' AND n.dl = 'Question'
                    AND p.src = a.src AND n.dst = a.dst)
"""

MIN_COMMENTS = 10


def heavily_commented_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per question title with at least ten comments: count and tag names."""
    return G.heavily_commented(load_graph(spark, data_dir), MIN_COMMENTS)


HEAVILY_COMMENTED_QUESTIONS_SQL = _TYPED + """
SELECT q.title, count(DISTINCT c.src)::BIGINT AS comments, list_sort(list(t.name)) AS tags
FROM te c JOIN te tg ON tg.src = c.dst AND tg.rel = 'TAGGED' AND tg.dl = 'Tag'
JOIN qa_nodes q ON q.node_id = c.dst JOIN qa_nodes t ON t.node_id = tg.dst
WHERE c.rel = 'COMMENTED_ON' AND c.sl = 'Comment' AND c.dl = 'Question'
GROUP BY q.title HAVING count(DISTINCT c.src) >= 10
"""

MIN_SHOWN = 10


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag name pairs shown together on more than ten questions."""
    return G.tag_cooccurrence(load_graph(spark, data_dir), MIN_SHOWN)


TAG_COOCCURRENCE_SQL = _TYPED + """
, qt AS (SELECT DISTINCT tg.src AS q, t.name AS tag FROM te tg JOIN qa_nodes t ON t.node_id = tg.dst
         WHERE tg.rel = 'TAGGED' AND tg.sl = 'Question' AND tg.dl = 'Tag' AND t.name IS NOT NULL)
SELECT a.tag AS tag1, b.tag AS tag2, count(*)::BIGINT AS shown_together
FROM qt a JOIN qt b ON a.q = b.q AND a.tag < b.tag
GROUP BY a.tag, b.tag HAVING count(*) > 10
ORDER BY shown_together DESC, tag1, tag2
"""


def users_in_all_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who have asked, answered and commented."""
    return G.users_in_all_roles(load_graph(spark, data_dir)).select("user_id", "display_name")


USERS_IN_ALL_ROLES_SQL = _TYPED + """
SELECT node_id AS user_id, display_name FROM qa_nodes u WHERE label = 'User'
  AND EXISTS (SELECT 1 FROM te WHERE src = u.node_id AND rel = 'ASKED' AND dl = 'Question')
  AND EXISTS (SELECT 1 FROM te WHERE src = u.node_id AND rel = 'PROVIDED' AND dl = 'Answer')
  AND EXISTS (SELECT 1 FROM te WHERE src = u.node_id AND rel = 'COMMENTED' AND dl = 'Comment')
"""

MIN_SCORE, MAX_PATH = 1, 5


def comment_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every undirected, edge-distinct path of one to five edges between
    comments scored above one."""
    g = load_graph(spark, data_dir)
    ends = g.nodes("Comment").where(F.col("score") > MIN_SCORE).select("node_id")
    return G.bounded_paths(g, ends, 1, MAX_PATH).select(
        "nodes", "edges", F.col("length").cast("int").alias("length")
    )


COMMENT_PATHS_SQL = """
WITH RECURSIVE
ends AS (SELECT node_id FROM qa_nodes WHERE label = 'Comment' AND score > 1),
adj AS (SELECT src AS node, dst AS nbr, edge_id FROM qa_edges
        UNION ALL SELECT dst, src, edge_id FROM qa_edges WHERE src <> dst),
walks(node, nodes, edges) AS (
  SELECT node_id, [node_id], []::BIGINT[] FROM ends
  UNION ALL
  SELECT a.nbr, list_append(w.nodes, a.nbr), list_append(w.edges, a.edge_id)
  FROM walks w JOIN adj a ON a.node = w.node
  WHERE len(w.edges) < 5 AND NOT list_contains(w.edges, a.edge_id))
SELECT nodes, edges, len(edges)::INTEGER AS length FROM walks
WHERE len(edges) >= 1 AND node IN (SELECT node_id FROM ends)
"""



def comment_path_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of these paths start at each comment scored above one, by length."""
    g = load_graph(spark, data_dir)
    ends = g.nodes("Comment").where(F.col("score") > MIN_SCORE).select("node_id")
    return path_counts(g, ends).withColumnRenamed("node_id", "comment_id")


COMMENT_PATH_COUNTS_SQL = f"""
WITH paths AS ({COMMENT_PATHS_SQL}),
lengths AS (SELECT DISTINCT node_id AS comment_id, length::INTEGER AS length
            FROM qa_nodes, range(1, 6) t(length) WHERE label = 'Comment' AND score > 1)
SELECT comment_id, l.length, count(p.length)::BIGINT AS paths
FROM lengths l LEFT JOIN paths p ON p.nodes[1] = comment_id AND p.length = l.length
GROUP BY ALL
"""

SPARK_NEEDLE = "spark"


def tag_shortest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hop distance between every pair of tags whose name contains 'spark'
    but is not exactly 'spark'."""
    g = load_graph(spark, data_dir)
    tags = g.nodes("Tag").where(G.name_contains("name", SPARK_NEEDLE)).select("node_id", "name")
    dist = G.shortest_path_lengths(g, tags)
    t1 = tags.select(F.col("node_id").alias("id1"), F.col("name").alias("tag1"))
    t2 = tags.select(F.col("node_id").alias("id2"), F.col("name").alias("tag2"))
    return dist.join(t1, "id1").join(t2, "id2").select(
        F.col("id1").alias("tag1_id"), "tag1", F.col("id2").alias("tag2_id"), "tag2",
        F.col("path_length").cast("int").alias("path_length"),
    )


def expert_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users ranked by whose answers others rely on, experts' reliance counting more."""
    return G.experts(load_graph(spark, data_dir))
