"""Jobs over map layers kept as lines of GeoJSON (``geo_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.places import nearest_place
from tessera.sources.geojson import parse_features
from tessera.sources.tables import read_table


def geojson_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature of the map layers with its properties, geometry type and,
    for points, longitude and latitude."""
    return parse_features(read_table(spark, data_dir, "geo_lines"))


def nearest_airfield(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest airfield to every town, and the way there in kilometres.

    Points without coordinates or with impossible ones are left out.
    """
    points = geojson_points(spark, data_dir).where(
        (F.col("geometry_type") == "Point") & F.col("lon").between(-180, 180) & F.col("lat").between(-90, 90)
    ).select("layer", F.col("line_id").alias("id"), F.col("properties")["onoma"].alias("name"), "lon", "lat")
    found = nearest_place(points.where("layer = 'towns'"), points.where("layer = 'airfields'"))
    return found.select(F.col("id").alias("town_id"), F.col("name").alias("town"), F.col("target_id").alias("airfield_id"),
                        F.col("target").alias("airfield"), "distance_km")


NEAREST_AIRFIELD_SQL = """
WITH f AS (SELECT line_id, layer, CASE WHEN json_valid(line) THEN line::JSON END AS j FROM geo_lines),
p AS (SELECT line_id, layer, (j->'properties')->>'onoma' AS name,
             TRY_CAST((j->'geometry'->'coordinates')->>0 AS DOUBLE) AS lon,
             TRY_CAST((j->'geometry'->'coordinates')->>1 AS DOUBLE) AS lat
      FROM f WHERE (j->>'type') = 'Feature' AND ((j->'geometry')->>'type') = 'Point'),
ok AS (SELECT * FROM p WHERE lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90),
d AS (SELECT t.line_id AS town_id, t.name AS town, a.line_id AS airfield_id, a.name AS airfield,
             2 * 6371 * asin(sqrt(least(1, sin(radians(a.lat - t.lat) / 2) ** 2 + cos(radians(t.lat)) * cos(radians(a.lat))
                                           * sin(radians(a.lon - t.lon) / 2) ** 2))) AS distance_km
      FROM (SELECT * FROM ok WHERE layer = 'towns') t LEFT JOIN (SELECT * FROM ok WHERE layer = 'airfields') a ON true)
SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY town_id ORDER BY distance_km, airfield_id) = 1
"""
