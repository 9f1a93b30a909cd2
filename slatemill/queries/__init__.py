"""Predefined queries: each takes a SparkSession and a directory of input tables and returns a DataFrame.

Queries that write output use a new directory under ``spark.checkpoint.dir``; the jobs in
``slatemill.plans`` and ``slatemill.streaming`` do the same work in a caller-specified directory.
Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL for the queries expressible in SQL.
"""
