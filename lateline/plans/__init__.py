"""Batch jobs and reports.

Each takes ``(spark, data_dir)``, where ``data_dir`` contains the input tables, and returns a DataFrame. Jobs that
write also take ``output``, which defaults to a new directory under ``spark.checkpoint.dir``.

The ``*_sql`` modules contain equivalent DuckDB queries, which the tests compare with the Spark results.
"""
