"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that persist data write to a new directory under ``spark.checkpoint.dir``; call the jobs in
``gridflow.plans`` and ``gridflow.streaming`` directly to choose the output paths. The ``*_sql`` modules
define equivalent DuckDB queries, and the tests compare the results.
"""
