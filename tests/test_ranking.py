"""Buckets of like size, and exact row numbers over them."""

from pyspark.sql import functions as F

from tessera.operators.ranking import bucketed_row_number, range_bucket


def test_one_far_value_does_not_fill_a_bucket(spark):
    values = [*range(1000), None, -5, 10**15]
    rows = spark.createDataFrame([(v,) for v in values], "seq long")
    bucketed = rows.withColumn("bucket", range_bucket(rows, "seq", 20)).toPandas().sort_values("seq", na_position="first")
    assert bucketed.bucket.is_monotonic_increasing and bucketed.bucket.iloc[0] == -1
    assert bucketed.groupby("bucket").size().max() <= 120
    ranked = bucketed_row_number(rows, [], range_bucket(rows, "seq", 20), [F.col("seq")])
    assert [r.rn for r in ranked.orderBy("seq").collect()] == list(range(1, 1004))
    assert rows.limit(0).withColumn("bucket", range_bucket(rows.limit(0), "seq", 20)).count() == 0
