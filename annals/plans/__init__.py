"""Batch jobs over the trip tables.

Functions that take ``(spark, data_dir)`` read ``data_dir/TABLE.parquet`` and return a DataFrame.
Jobs that write tables use a new scratch warehouse; their helper functions accept a caller-supplied
warehouse. Each ``*_sql`` module defines the expected output of the matching jobs in DuckDB SQL.
"""
