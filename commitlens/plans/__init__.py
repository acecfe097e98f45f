"""The reports, one module per theme.

Each report is a function of DataFrames; each has a ``<name>_job(spark,
data_dir)`` companion that reads the input tables, and most have a
``<NAME>_SQL`` string stating the expected rows in DuckDB SQL for the tests.
"""
