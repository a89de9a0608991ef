"""Predefined jobs that run on a directory of tables.

Every job is a function `job(spark, data_dir)` that returns a DataFrame. Jobs that write data also
accept `output`, which defaults to a new directory under `spark.checkpoint.dir`.

The `*_sql` modules contain DuckDB reference queries for the corresponding jobs, used by the tests.
"""
