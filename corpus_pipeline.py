"""From raw documents to training sequences, in five stages.

Each stage works on all that the one before it kept, and its result is stored
before the next begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import documents_table
from tessera.llm.exact_dedup import exact_duplicates
from tessera.llm.jobs import labels_table, vocabulary
from tessera.llm.packing import pack_documents
from tessera.llm.quality import apply_quality_rules, fit_quality
from tessera.llm.simhash import simhash_components
from tessera.llm.toxicity import fit_toxicity, score_toxicity
from tessera.runtime import cut_lineage, scratch_dir


def whole_rows(docs: DataFrame) -> DataFrame:
    """Each document as one value beside its text, so that no column name can clash."""
    return docs.select(F.struct("*").alias("document"), "text")


def numbered_rows(docs: DataFrame) -> DataFrame:
    """Each document with a ``key`` of its own, its id and a row number, stored.

    Ids may repeat or be null, keys are never equal.
    """
    key = F.struct("doc_id", F.monotonically_increasing_id().alias("row")).alias("key")
    return cut_lineage(docs.select(F.struct("*").alias("document"), key)).select("*", "document.text")


def only(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The documents of the rows whose key is in ``keys``."""
    return rows.join(keys.select("key.row"), F.col("key.row") == F.col("row"), "left_semi").select("document.*")


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, null and empty texts among them.

    Repeated rows and null ids are judged by their texts like all others; an
    empty table stays empty.
    """
    ratios = fit_quality(docs, labels_table(spark, sf_dir))
    return apply_quality_rules(whole_rows(docs), ratios, id="document").where("kept").select("document.*")


def drop_toxic_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents predicted as toxic.

    Null and empty texts, repeated rows and null ids are judged by their texts
    like all others; an empty table stays empty.
    """
    model = fit_toxicity(docs, labels_table(spark, sf_dir))
    return score_toxicity(whole_rows(docs), model, id="document").where("predicted = 0").select("document.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the largest id of all with an equal text.

    Exactly one row of each group stays, also where ids repeat or are null.
    Null and empty texts are one group; an empty table stays empty.
    """
    rows = numbered_rows(docs)
    return only(rows, exact_duplicates(rows.select("key", "text"), id="key", keep="largest").where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Exactly one row of each group stays, also where ids repeat or are null.
    Texts without words are one group; an empty table stays empty.
    """
    rows = numbered_rows(docs)
    groups = simhash_components(rows.select("key", "text"), id="key", shingle_words=3, max_distance=3)
    return only(rows, groups.where(F.col("key") == F.col("component_id")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the remaining documents out in sequences of 1024 tokens.

    Repeated rows and null ids are packed each, a null text as one closing
    token; an empty table gives no pieces.
    """
    return pack_documents(docs, vocabulary("byte_bpe_50k.json", None))


STAGES = [
    ("quality rules", keep_good_texts),
    ("toxicity", drop_toxic_texts),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder; return the packed pieces."""
    folder = scratch_dir(spark, "corpus-pipeline")
    docs = documents_table(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
