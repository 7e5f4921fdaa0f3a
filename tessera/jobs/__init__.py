"""Ready-made jobs over a folder of Parquet tables.

Each job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns its result as a DataFrame. Jobs that also write
side outputs put them in a fresh folder under the session's checkpoint root.
Where a job's result can be stated in SQL, the module keeps that SQL beside
it as a constant; the tests run it on DuckDB and compare.
"""
