"""Readers and writers: Parquet tables, CSV, nested documents, GeoJSON, graphs."""
