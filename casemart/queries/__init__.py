"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

The directory contains ``incidents.parquet``, ``incident_lines.parquet`` and
``incident_feed.parquet``. Queries that write output use a new directory in the workspace and
return the written data.

The ``*_SQL`` constant next to a query is its reference implementation in DuckDB SQL, written for
clarity rather than scale. The tests check that both produce the same result.
"""
