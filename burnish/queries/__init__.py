"""Predefined queries over a directory of customer tables.

Each query takes `(spark, data_dir)` and returns a DataFrame. Queries that write tables use a new
directory under `spark.checkpoint.dir` and return the data read back from it. Where a result can be
expressed in SQL, the matching `_sql` module holds an independent DuckDB reference query.
"""
