"""Line-delimited GeoJSON features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Properties differ per layer, so they are read as a string map; geometry
# coordinates are kept as raw JSON text and parsed only for points.
FEATURE_SCHEMA = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
    T.StructField("geometry", T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("coordinates", T.StringType()),
    ])),
])


def parse_features(lines: DataFrame, line: str = "line") -> DataFrame:
    """The rows whose text column ``line`` holds one GeoJSON Feature, with
    ``properties``, ``geometry_type``, ``lon`` and ``lat`` in place of the text.

    Coordinates are ``[lon, lat]``, a height after them is ignored;
    geometries other than points keep null coordinates. Null, blank and
    broken lines and other JSON values hold no feature.
    """
    others = [c for c in lines.columns if c != line]
    parsed = lines.withColumn("_feature", F.from_json(line, FEATURE_SCHEMA))
    coords = F.from_json(F.col("_feature.geometry.coordinates"), "array<double>")
    is_point = F.col("_feature.geometry.type") == "Point"
    return parsed.where(F.col("_feature.type") == "Feature").select(
        *others,
        F.col("_feature.properties").alias("properties"),
        F.col("_feature.geometry.type").alias("geometry_type"),
        F.when(is_point, F.get(coords, 0)).alias("lon"),
        F.when(is_point, F.get(coords, 1)).alias("lat"),
    )


def geojson_scan(spark: SparkSession, path: str) -> DataFrame:
    """The features of line-delimited GeoJSON files, as ``parse_features`` returns them."""
    return parse_features(spark.read.text(path), "value")
