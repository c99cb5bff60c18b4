"""Predefined queries. Each takes a SparkSession and the input data directory.

Queries that write or publish data use a new directory under ``spark.checkpoint.dir`` and return
the output read back from it. Use ``jobs`` and ``streaming`` to set custom output locations.
Streaming queries process all available data and then stop.

Each module has a companion ``_sql`` module with equivalent DuckDB SQL for the tests.
"""
