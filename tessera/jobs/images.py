"""Jobs over small grey-scale pictures (``images``)."""

from __future__ import annotations

import time

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.arrays import flatten_scale
from tessera.functions.hashing import seeded_hash
from tessera.jobs.embeddings import KS, holdout
from tessera.operators.ml.centres import (
    Projected,
    assign,
    fit_bisecting,
    fit_kmeans,
    profiles,
    project,
    score_clusterings,
    vector_blocks,
)
from tessera.operators.ml.reduce import PcaModel, apply_components, fit_components
from tessera.runtime import scratch_dir
from tessera.sources.csv import csv_sink
from tessera.sources.tables import read_table

SIDE = 28
HOLDOUT_SEED, HOLDOUT_FRACTION = 1, 0.1
COMPONENTS = 40
METHODS = {"kmeans": fit_kmeans, "bisecting_kmeans": fit_bisecting}
PASSES = {"max_iter": 20, "tol": 1e-4}
SEEDS = range(1, 6)


def flatten_scale_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every picture as one vector of 784 values from 0 to 1, null where the
    grid is not 28 by 28 or lacks a pixel."""
    whole = (F.size("pixels") == SIDE) & F.forall("pixels", lambda line: (F.size(line) == SIDE) & F.forall(
        line, lambda pixel: pixel.isNotNull()))
    return read_table(spark, data_dir, "images").select(
        "image_id", "split", "label", F.when(whole, flatten_scale("pixels")).alias("vector"))


def hold_back(images: DataFrame) -> DataFrame:
    """Add ``held_back``: true for the tenth of the pictures that comes first in a seeded hash order.

    Only the ids are ranked, so no picture is moved.
    """
    place = F.struct(seeded_hash(HOLDOUT_SEED, "image_id").alias("hash"), F.col("image_id").alias("id"))
    first = holdout(images.select("image_id"), "image_id", HOLDOUT_FRACTION, HOLDOUT_SEED).where("part = 'validation'")
    return images.withColumn("held_back", place <= first.agg(F.max(place)).scalar())


def compare_runs(fit: dict[str, RDD], held_back: RDD, reduction: PcaModel) -> tuple[list[tuple], list[tuple]]:
    """Cluster the ``fit`` blocks of ``raw`` and ``reduced`` vectors by every method
    and k, and score how well the clusters separate ``held_back``.

    Returns the scores of every k, and for each kind of vector and method its
    best k (the smallest on ties), silhouette and seconds.
    """
    scores, runs = [], []
    for column, blocks in fit.items():
        for method, cluster in METHODS.items():
            start = time.perf_counter()
            found = cluster(blocks, list(KS), 1, **PASSES)
            if column == "reduced":
                found = [Projected(c, reduction.mean, reduction.components) for c in found]
            tried = [(column, method, k, score[0]) for k, score in zip(KS, score_clusterings(held_back, found))]
            best = max(tried, key=lambda row: (-2.0 if row[3] is None else row[3], -row[2]))
            scores += tried
            runs.append((*best, time.perf_counter() - start))
    return scores, runs


def cluster_images(images: DataFrame, column: str, method: str, k: int) -> DataFrame:
    """Add ``cluster``, numbered from 0 without gaps.

    Up to ``k`` different pictures are a cluster each. Otherwise the tightest of
    a few seeded clusterings into ``k`` groups counts, a full one before one
    with empty groups.
    """
    if images.select(F.xxhash64("vector")).distinct().limit(k + 1).count() <= k:
        different = images.select("vector").distinct().collect()
        numbers = [(row["vector"], n) for n, row in enumerate(sorted(different))]
        numbered = images.sparkSession.createDataFrame(numbers, "vector array<double>, cluster int")
        return images.join(F.broadcast(numbered), "vector")
    blocks = vector_blocks(images, column, np.float32)
    found = [METHODS[method](blocks, [k], seed, **PASSES)[0] for seed in SEEDS]
    sizes = profiles(blocks, found)
    blocks.unpersist()
    best = min(range(len(found)), key=lambda i: (k - np.count_nonzero(sizes[i].size), sizes[i].spread.sum()))
    filled = [int(n) for n in np.flatnonzero(sizes[best].size)]
    number = F.array_position(F.array(*map(F.lit, filled)), F.col("cluster")) - 1
    return assign(images, found[best], column, np.float32).withColumn("cluster", number.cast("int"))


def image_clustering_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole image job: the cluster of every usable test picture.

    A tenth of the training pictures is held back. Two methods on raw and on
    reduced vectors are fitted on the others for every k, and the run that
    separates the held-back pictures best decides how the test pictures are
    grouped. The scores of every k and the compared runs are written as CSV.
    """
    out = out_dir or scratch_dir(spark, "image_clustering")
    usable = flatten_scale_images(spark, data_dir).where(F.col("vector").isNotNull())
    usable.write.mode("overwrite").parquet(f"{out}/vectors")
    images = spark.read.parquet(f"{out}/vectors")
    train = hold_back(images.where("split = 'train'"))
    raw, held_back = (vector_blocks(train.where(part), "vector", np.float32) for part in ("NOT held_back", "held_back"))
    reduction = fit_components(raw, COMPONENTS)
    reduced = raw.map(lambda block: (project(block[0], reduction.mean, reduction.components), block[1])).persist(
        StorageLevel.MEMORY_AND_DISK)
    scores, runs = compare_runs({"raw": raw, "reduced": reduced}, held_back, reduction)
    for blocks in (raw, reduced, held_back):
        blocks.unpersist()
    csv_sink(spark.createDataFrame(scores, "vectors string, method string, k int, silhouette double"), f"{out}/k_scores")
    csv_sink(spark.createDataFrame(runs, "vectors string, method string, k int, silhouette double, seconds double"),
             f"{out}/runs")
    column, method, k, _, _ = max(runs, key=lambda run: -2.0 if run[3] is None else run[3])
    test = apply_components(images.where("split = 'test'"), reduction, "vector", "reduced").withColumn("raw", F.col("vector"))
    return cluster_images(test, column, method, k).select("image_id", "label", "cluster")
