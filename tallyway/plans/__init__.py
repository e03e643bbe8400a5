"""Batch analytics pipelines, one package per domain.

Every package has the same layers: modules of DataFrame transformations, ``jobs`` that read and write
tables, ``queries`` that run on a directory of Parquet tables, and ``sql``, which holds the equivalent
DuckDB queries that the tests use as a reference.
"""
