"""Predefined queries over a directory of lake datasets: ``query(spark, data_dir) -> DataFrame``.

``data_dir`` contains one ``<name>.parquet`` per dataset (see ``lakeload.sources.datasets``) and is never modified.
Queries that modify a table use a copy in the session's shared directory, so they act as dry runs of the real jobs.

The ``*_SQL`` constant next to a query is an independent DuckDB reference implementation; the tests compare the two.
"""
