"""Exact duplicates by sorting contents.

Sampled splitters deal the texts out by content, each range is sorted, and
every text is compared in full with its neighbour. Only built-in functions run.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.runtime import cut_lineage

HEAD = 24
SPLIT_ROWS = 256
MOST_SPLIT_GROUPS = 100_000


def normalised(text: F.Column) -> F.Column:
    """Text with A to Z lower-cased and all else as it is; null counts as empty."""
    return F.coalesce(F.translate(text, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def exact_duplicates(
    documents: DataFrame, id: str = "doc_id", text: str = "text", keep: str = "largest"
) -> DataFrame:
    """Name, for every document, the row that stays of all rows with an equal text.

    Texts are equal when identical after lower-casing A to Z; null, like an
    empty text, equals other empty texts. ``keep`` is "smallest" or "largest"
    and says which id stays. Returns the id, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256``. Rows that repeat an id are counted each.

    A group with many copies is cut into parts by id before the shuffle, so no
    task gets more than a part; the parts' results are put together by digest.
    """
    chosen = {"smallest": F.min, "largest": F.max}[keep]
    rows = documents.select(F.col(id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.withColumn("mark", F.xxhash64(F.lower("text")))
    part_rows = max(SPLIT_ROWS, documents.count() // MOST_SPLIT_GROUPS)
    # At most MOST_SPLIT_GROUPS groups can be this large, which bounds the broadcast.
    large = rows.groupBy("mark").agg(F.count("*").alias("copies")).where(F.col("copies") > part_rows)
    parts = F.coalesce(F.ceil(F.col("copies") / part_rows), F.lit(1))
    dealt = (
        rows.join(F.broadcast(large), "mark", "left")
        .withColumn("part", F.pmod(F.xxhash64("id"), parts))
        .withColumn("split", F.col("copies").isNotNull())
        .withColumn("head", normalised(F.substring("text", 1, HEAD)))
        .repartitionByRange("head", "mark", "part")
        .select("id", "head", "mark", "part", "split", normalised(F.col("text")).alias("content"))
    )
    alike = Window.partitionBy("head", "mark", "part")
    in_order = alike.orderBy("content", "id")
    changes = F.when(F.col("content") == F.lag("content").over(in_order), 0).otherwise(1)
    runs = dealt.select("*", changes.alias("change")).select(
        "id", "head", "mark", "part", "split", F.sha2("content", 256).alias("text_sha256"),
        F.sum("change").over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("run"),
    )
    run = Window.partitionBy("head", "mark", "part", "run")
    settled = cut_lineage(
        runs.select(
            "id", "text_sha256", "split", "part",
            chosen("id").over(run).alias("keep_id"), F.count("*").over(run).alias("group_size"),
        )
    )
    whole = settled.where(~F.col("split")).select("id", "keep_id", "group_size", "text_sha256")
    pieces = settled.where("split").groupBy("text_sha256", "part", "keep_id", "group_size").agg(F.count("*"))
    joined = pieces.groupBy("text_sha256").agg(
        chosen("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )
    split = settled.where("split").select("id", "text_sha256").join(F.broadcast(joined), "text_sha256")
    return whole.unionByName(split).select(
        F.col("id").alias(id), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
