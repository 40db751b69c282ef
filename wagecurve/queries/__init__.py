"""Predefined queries that run the jobs and reports on a folder of input tables.

Each query takes a SparkSession and the folder and returns a DataFrame. Jobs that write data use a
scratch warehouse, so the input tables are never modified. The ``*_sql`` modules contain equivalent
DuckDB SQL, which the tests use as a reference.
"""
