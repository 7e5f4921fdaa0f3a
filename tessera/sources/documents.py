"""Nested document collections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def document_scan(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "json") -> DataFrame:
    """Read a collection with a declared nested schema. Fields absent from a
    document are null; with JSON lines, fields not in the schema are ignored."""
    return spark.read.schema(schema).format(fmt).load(path)
