"""Picture vectors and clusters."""

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tessera.jobs.images import cluster_images, flatten_scale_images, image_clustering_run


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_run_gives_tight_clusters_of_all_test_pictures(spark, data_root, dataset):
    folder = f"{data_root}/{dataset}"
    found = image_clustering_run(spark, folder)
    test = flatten_scale_images(spark, folder).where("split = 'test' AND vector IS NOT NULL")
    rows = test.join(found.select("image_id", "cluster"), "image_id").toPandas()
    assert len(rows) == test.count() == found.count()
    numbers = sorted(rows.cluster.unique())
    assert numbers == list(range(len(numbers))) and 5 <= len(numbers) <= 10
    vectors = np.stack(rows.vector)
    groups = [vectors[rows.cluster == n] for n in numbers]
    spread = sum(((group - group.mean(0)) ** 2).sum() for group in groups)
    raw = test.select(array_to_vector("vector").alias("features")).cache()
    known = min(KMeans(k=len(numbers), seed=s).fit(raw).summary.trainingCost for s in range(20, 28))
    assert spread <= 1.3 * known


def test_few_different_pictures_are_a_cluster_each(spark):
    rows = [(1, [0.0, 1.0]), (2, [0.0, 1.0]), (3, [1.0, 1.0])]
    images = spark.createDataFrame(rows, "image_id long, vector array<double>").withColumn("raw", array_to_vector("vector"))
    found = {r.image_id: r.cluster for r in cluster_images(images, "raw", "kmeans", 5).collect()}
    assert found[1] == found[2] != found[3] and set(found.values()) == {0, 1}


def test_vectors_of_broken_grids_are_null(spark, data_root):
    vectors = flatten_scale_images(spark, f"{data_root}/odd")
    assert vectors.where("vector IS NULL").count() > 0
    assert vectors.where("vector IS NOT NULL").where((F.size("vector") != 784) | F.exists("vector", lambda x: ~x.between(0, 1))).isEmpty()
