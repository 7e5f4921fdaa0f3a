"""Nearest places on the globe.

Places are rows with an id, a name, a longitude and a latitude in degrees.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

# Edges of the cubes that group places, in earth radii: from about 3,200 km
# down to 100 m.
CUBE_EDGES = [2.0 ** -n for n in (1, 4, 7, 10, 13, 16)]

# The globe passes through fewer than 10,000 cubes of this size.
BROADCAST_EDGE = 2.0 ** -4


def great_circle_km(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Shortest way over the surface of a spherical earth (haversine formula)."""
    dlat, dlon = F.radians(lat2 - lat1) / 2, F.radians(lon2 - lon1) / 2
    h = F.sin(dlat) ** 2 + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.sin(dlon) ** 2
    return F.asin(F.sqrt(F.least(h, F.lit(1.0)))) * 2 * EARTH_RADIUS_KM


def _spots(places: DataFrame) -> DataFrame:
    """Add ``spot``, equal for places at the same point of the globe: its
    longitude and latitude, with one spelling for the poles, for the 180th
    meridian and for zero."""
    lon = F.when(F.abs("lat") == 90, 0.0).when(F.col("lon") == -180, 180.0).otherwise(F.col("lon"))
    return places.withColumn("spot", F.struct((lon + 0.0).alias("lon"), (F.col("lat") + 0.0).alias("lat")))


def _xyz(spot: str) -> Column:
    """The spot as a point of the unit sphere."""
    lon, lat = F.radians(f"{spot}.lon"), F.radians(f"{spot}.lat")
    return F.struct((F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"))


def _cube(point: str, edge: float) -> Column:
    return F.struct(*[F.floor(F.col(f"{point}.{axis}") / edge).alias(axis) for axis in "xyz"])


def _all_cubes(edge: float) -> Column:
    """Every cube of this size that the globe can touch."""
    reach = int(1 / edge)
    places = product(range(-reach, reach + 1), repeat=3)
    return F.array(*[F.struct(*[F.lit(at).cast("long").alias(axis) for axis, at in zip("xyz", p)]) for p in places])


def _straight(a: str, b: str) -> Column:
    return F.sqrt(sum((F.col(f"{a}.{axis}") - F.col(f"{b}.{axis}")) ** 2 for axis in "xyz"))


def nearest_place(places: DataFrame, targets: DataFrame) -> DataFrame:
    """For every row of ``places``, the nearest row of ``targets``:
    ``id, name, target_id, target, distance_km``.

    Both tables hold ``id, name, lon, lat``. Targets at one spot tie, and the
    smallest id wins; without targets the last three columns are null.

    The search goes from large cubes to small ones. Each cube has one member
    that stands for it. No member is further from that one than the cube's
    diagonal, so a cube is dropped once another one's member is surely nearer.
    A place is therefore compared with few cubes, however dense the targets
    are and however far away.
    """
    at = _spots(targets).groupBy("spot").agg(F.min(F.struct("id", "name")).alias("target")).withColumn("point", _xyz("spot"))
    for n, edge in enumerate(CUBE_EDGES):
        at = at.withColumn(f"cube{n}", _cube("point", edge))
    spots = _spots(places)
    search = spots.select("spot").distinct().withColumn("from", _xyz("spot"))

    search = search.withColumn("parent", F.explode(_all_cubes(CUBE_EDGES[0])))
    per_spot = Window.partitionBy("spot")
    for n, edge in enumerate(CUBE_EDGES):
        parent = F.col(f"cube{max(0, n - 1)}")
        cubes = at.groupBy(parent.alias("parent"), F.col(f"cube{n}").alias("cube")).agg(F.min("point").alias("member"))
        near = search.join(F.broadcast(cubes) if edge >= BROADCAST_EDGE else cubes, "parent")
        near = near.withColumn("away", _straight("from", "member")).withColumn("best", F.min("away").over(per_spot))
        diagonal = edge * 3 ** 0.5 + 1e-9
        search = near.where(F.col("away") - diagonal <= F.col("best")).select("spot", "from", F.col("cube").alias("parent"))

    last = at.select(F.col(f"cube{len(CUBE_EDGES) - 1}").alias("parent"), F.col("spot").alias("there"), "target")
    km = great_circle_km(F.col("spot.lon"), F.col("spot.lat"), F.col("there.lon"), F.col("there.lat"))
    found = search.join(last, "parent").groupBy("spot").agg(
        F.min(F.struct(km.alias("km"), F.col("target.id").alias("id"), F.col("target.name").alias("name"))).alias("found"))
    return spots.join(found, "spot", "left").select(
        "id", "name", F.col("found.id").alias("target_id"), F.col("found.name").alias("target"),
        F.col("found.km").alias("distance_km"))
