"""Queries over a folder of stored tables, one function per query.

Each function takes a session and the folder holding the tables
(``<folder>/<table>.parquet``) and returns a DataFrame. The DuckDB SQL files
beside these modules state the same results independently, as tests.
"""
