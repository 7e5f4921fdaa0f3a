"""Ready-made corpus jobs: each takes a session and a folder of Parquet tables.

Jobs that need a tokenizer read its file from the folder given as
``tokenizers``, by default the one that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (
    bpe,
    cross_entropy,
    exact_dedup,
    language,
    line_dedup,
    neighbours,
    packing,
    periodic,
    quality,
    search,
    simhash,
    toxicity,
)
from tessera.llm.batches import documents_table


def fold(id: str, folds: int) -> F.Column:
    """Stable fold of a row, from the CRC-32 of its id written as text."""
    return F.crc32(F.col(id).cast("string").cast("binary")) % folds


def labels_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality and toxicity labels, which cover some of the documents."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def vocabulary(name: str, tokenizers: str | None) -> str:
    """A tokenizer's JSON, read on the driver and sent to the tasks."""
    return Path(tokenizers or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from those outside fold 2 of 4.

    Documents of that fold are marked ``held_out``.
    """
    documents = documents_table(spark, data_dir)
    held_out = fold("doc_id", 4) == 2
    profiles = language.fit_language_profiles(documents.where(~held_out))
    found = language.identify_language(documents, profiles)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """All documents as byte-level tokens in sequences of 1024."""
    return packing.pack_documents(documents_table(spark, data_dir), vocabulary("byte_bpe_50k.json", tokenizers))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside fold 1 of 3.

    Documents of that fold are marked ``held_out``.
    """
    documents = documents_table(spark, data_dir)
    held_out = fold("doc_id", 3) == 1
    model = toxicity.fit_toxicity(documents, labels_table(spark, data_dir).where(~held_out))
    scored = toxicity.score_toxicity(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted", "evidence")


def document_encodings(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document encoded and decoded, as token counts and digests."""
    return bpe.encoding_digests(documents_table(spark, data_dir), vocabulary("word_bpe_49k.json", tokenizers))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of all with an equal text: the one with the largest id."""
    return exact_dedup.exact_duplicates(documents_table(spark, data_dir), keep="largest")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document, compared with those labelled as good."""
    documents = documents_table(spark, data_dir)
    return quality.apply_quality_rules(documents, quality.fit_quality(documents, labels_table(spark, data_dir)))


def document_loss_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much better a model of good documents predicts each document than one of all documents."""
    documents = documents_table(spark, data_dir)
    return cross_entropy.loss_differences(documents, labels_table(spark, data_dir))


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text of every web page without the lines that its site repeats."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return line_dedup.drop_site_boilerplate(
        pages.select(
            "page_id",
            line_dedup.host_of(F.col("url")).alias("host"),
            line_dedup.visible_lines(F.col("html")).alias("text"),
        )
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word SimHashes link at three bits or fewer."""
    return simhash.simhash_components(documents_table(spark, data_dir), shingle_words=3, max_distance=3)


def document_runs(documents: DataFrame) -> DataFrame:
    """Periodic runs of every document: their number, the longest one, and digests of all runs and of the collapsed text."""
    found = periodic.periodic_runs(documents).withColumn(
        "longest",
        F.array_max(F.transform("runs", lambda r: F.struct(r.length, (-r.start).alias("before"), (-r.period).alias("finer")))),
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    period = -F.col("longest.finer")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.before")).alias("start"),
        "longest.length",
        period.alias("period"),
        F.expr("1000 * longest.length div -longest.finer").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return neighbours.nearest_neighbours(rows, rows.where(F.col("vec_id") % 100 == 0))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return search.search_documents(documents_table(spark, data_dir), items)
