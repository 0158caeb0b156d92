"""Predefined queries that take ``(spark, data_dir)`` and read the input tables from ``data_dir``.

Queries write any output to a new directory under ``spark.checkpoint.dir`` and log its path. To set
the output paths, call the jobs in ``wattmill.plans`` and ``wattmill.streaming`` instead.

Each ``<name>_sql`` module holds DuckDB reference SQL that the tests use to verify ``<name>``.
"""
