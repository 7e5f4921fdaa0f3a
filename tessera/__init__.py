"""tessera: Spark DataFrame and Structured Streaming jobs for retail reporting,
nested-document queries, graph patterns and paths, request-log replays,
plan audits, and distributed classification and clustering.

Every public operator takes and returns DataFrames; ``tessera.jobs`` holds
ready-made jobs that read a folder of Parquet tables and return a result.
"""

__version__ = "0.1.0"
