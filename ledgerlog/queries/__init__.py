"""Built-in queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Queries that also write files, such as a model or rejected records, take an optional ``output_dir``,
which defaults to a new directory under ``spark.checkpoint.dir``.

Each module has a companion ``*_sql`` module with reference implementations in plain DuckDB SQL,
not optimized for scale. The tests validate the queries against them.
"""
