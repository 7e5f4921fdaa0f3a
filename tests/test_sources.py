"""Sources and sinks on small files written by the tests."""

import json

from pyspark.sql import functions as F

from tessera.functions.arrays import flatten_scale
from tessera.sources.geojson import geojson_scan


def test_geojson_points_and_other_geometries(spark, tmp_path):
    # Invented places: two points, one with a line break in its name, and
    # an empty multipolygon.
    lines = [
        {"type": "Feature", "properties": {"code": 7, "title": "Ζεφυρώνα", "kind": "village"},
         "geometry": {"type": "Point", "coordinates": [12.5, -4.25]}},
        {"type": "Feature", "properties": {"code": 8, "title": "Quillmere\n"},
         "geometry": {"type": "Point", "coordinates": [3.125, 60.5]}},
        {"type": "Feature", "properties": {"note": "blank"}, "geometry": {"type": "MultiPolygon", "coordinates": []}},
    ]
    path = tmp_path / "layer.json"
    path.write_text("\n".join(json.dumps(x, ensure_ascii=False) for x in lines) + "\n", encoding="utf-8")
    rows = geojson_scan(spark, str(path)).orderBy(F.col("lon").asc_nulls_last()).collect()
    assert [(r.geometry_type, r.lon, r.lat) for r in rows] == [
        ("Point", 3.125, 60.5), ("Point", 12.5, -4.25), ("MultiPolygon", None, None)]
    assert rows[1].properties["title"] == "Ζεφυρώνα" and rows[1].properties["code"] == "7"
    assert rows[0].properties["title"] == "Quillmere\n"


def test_flatten_scale(spark):
    df = spark.createDataFrame([([[0, 255], [51, 102]],)], "pixels array<array<int>>")
    assert df.select(flatten_scale("pixels").alias("v")).first().v == [0.0, 1.0, 0.2, 0.4]


def _sales_rows():
    # Invented receipts: a quoted comma, a null mall, blank text and ages on
    # both sides of the valid range.
    return [
        ("Q-70", "P-31", "other", 44, "Lamps, Candles", 3, 91.75, "voucher", "17-03-24", "Harbour Arcade"),
        ("Q-71", "P-32", "other", 0, "Kites", 6, 8.5, "coins", "29-02-24", None),
        ("Q-72", "  ", "none", 121, "Ropes", 4, 63.0, "coins", "02-11-24", "Old Dock Hall"),
        ("Q-73", "P-34", " ", 1, "Kites", 9, 77.25, "cheque", "02-11-24", "Harbour Arcade"),
    ]
