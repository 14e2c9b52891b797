"""Predefined queries over a collection directory (see ``clipworks.sources.tables``).

Each query takes a SparkSession and the collection directory and returns a DataFrame. Queries that write
data also take an ``output`` directory, which defaults to a new directory under ``spark.checkpoint.dir``.

``sql/`` contains DuckDB SQL reference implementations of many queries, which the tests compare against.
"""
