"""Helpers for registering SQL views. Any existing view with the same name is replaced."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def register_session_views(tables: Mapping[str, DataFrame]) -> None:
    """Register tables as session-scoped temporary views under their unqualified names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def register_global_views(tables: Mapping[str, DataFrame]) -> None:
    """Expose tables as ``global_temp.<name>`` to every session of the application."""
    for name, df in tables.items():
        df.createOrReplaceGlobalTempView(name)


def register_sql_view(
    spark: SparkSession, name: str, query: str, *, shared: bool
) -> None:
    """Register a SQL query as a session-scoped temporary view, or a global one if ``shared``.

    The query is resolved on every read, unlike a DataFrame, which keeps its initial file listing.
    """
    spark.sql(
        f"CREATE OR REPLACE {'GLOBAL' * shared} TEMP VIEW {quoted(name)} AS {query}"
    )


def quoted(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
