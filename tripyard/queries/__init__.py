"""Predefined queries: functions that take ``(spark, data_dir)`` and read a directory of tables.

Each shows how to combine the operators and jobs. Queries that need a warehouse, landing directory
or stream create one in scratch space. Each constant ending in ``_SQL`` is a straightforward DuckDB
reference implementation of the query above it; the tests compare their results.
"""
