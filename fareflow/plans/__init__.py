"""Runnable jobs. Each takes a session and the folder that holds the input tables
(``<name>.parquet``) and returns a DataFrame. Jobs that load data also write their tables to
the session's warehouse folder. Many jobs carry a DuckDB statement of the same result
(``*_SQL`` constants) that the tests use as an independent check.
"""
