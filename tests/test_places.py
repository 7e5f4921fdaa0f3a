"""Nearest places against every distance worked out one by one."""

import math
import random

from tessera.operators.places import nearest_place
from tessera.sources.geojson import parse_features

PLACES = "id long, name string, lon double, lat double"


def distance(a, b):
    lon1, lat1, lon2, lat2 = map(math.radians, (*a, *b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def test_nearest_place_anywhere_on_the_globe(spark):
    rng = random.Random(5)

    def spots(n):
        dense = [(25 + rng.random() / 100, 38 + rng.random() / 100) for _ in range(n)]
        wide = [(rng.uniform(-180, 180), rng.uniform(-90, 90)) for _ in range(n)]
        return dense + wide + [(180.0, 10.0), (-179.999, 10.0), (0.0, 90.0), (120.0, 90.0), (0.0, -90.0), (-0.0, 0.0)]

    towns = [(i, f"town {i}", *s) for i, s in enumerate(spots(60))]
    fields = [(i, f"field {i}", *s) for i, s in enumerate(spots(40))]
    found = nearest_place(spark.createDataFrame(towns, PLACES), spark.createDataFrame(fields, PLACES)).collect()
    assert len(found) == len(towns)
    at = {row[0]: row[2:] for row in towns}
    for row in found:
        best = min(distance(at[row.id], f[2:]) for f in fields)
        assert math.isclose(row.distance_km, best, rel_tol=1e-6, abs_tol=1e-6)
        assert math.isclose(distance(at[row.id], fields[row.target_id][2:]), best, rel_tol=1e-6, abs_tol=1e-6)


def test_equal_spots_take_the_smallest_id_and_no_target_gives_null(spark):
    towns = spark.createDataFrame([(1, "a", 180.0, 0.0), (2, "a", 180.0, 0.0)], PLACES)
    fields = spark.createDataFrame([(9, "west", -180.0, 0.0), (8, "east", 180.0, -0.0), (7, "far", 0.0, 0.0)], PLACES)
    assert [(r.id, r.target_id, r.distance_km) for r in nearest_place(towns, fields).orderBy("id").collect()] == [
        (1, 8, 0.0), (2, 8, 0.0)]
    assert [(r.id, r.target_id) for r in nearest_place(towns, fields.limit(0)).orderBy("id").collect()] == [(1, None), (2, None)]


def test_lines_without_a_feature_are_left_out(spark):
    # Lines invented for the test, some of them broken on purpose.
    lines = ['{"type": "Feature", "properties": {"onoma": "A\\n"}, "geometry": {"type": "Point", "coordinates": [3, 4, 120.5]}}',
             '{"type": "Feature", "properties": null, "geometry": {"type": "Point", "coordinates": []}}',
             '{"type": "Feature", "properties": {}, "geometry": null}', '{"type": "Feature", "properties": {"onoma": "B"}, "geom',
             '[1]', '7', 'text', ' ', None, '{"type": "FeatureCollection", "features": []}']
    rows = parse_features(spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")).orderBy("line_id").collect()
    assert [(r.line_id, r.geometry_type, r.lon, r.lat) for r in rows] == [
        (0, "Point", 3.0, 4.0), (1, "Point", None, None), (2, None, None, None)]
    assert rows[0].properties == {"onoma": "A\n"}
