"""Helpers for unpivoting columns into rows, to process many columns in one scan and one shuffle."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, struct
from pyspark.sql.types import StructType


def unpivot_rows(
    df: DataFrame, projections: Iterable[Mapping[str, Column]], keep: Sequence[str] = ()
) -> DataFrame:
    """Explode each row into one row per name-to-expression mapping, retaining ``keep`` columns."""
    structs = [
        struct(*(expr.alias(name) for name, expr in exprs.items()))
        for exprs in projections
    ]
    return df.select(*keep, inline(array(*structs)))


def unpivot_as_strings(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and a string ``value``, retaining ``keep``."""
    value_cols = [col(column).cast("string").alias(column) for column in columns]
    return df.unpivot(list(keep), value_cols, "column_name", "value")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame whose rows are embedded in the query plan.

    A DataFrame built from a plain list would run Python tasks every time it is read.
    """
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def reindex_summary(
    summary_df: DataFrame, column: str, names: Sequence[str]
) -> DataFrame:
    """Reindex a summary to one row per entry in ``names``, with nulls for missing entries."""
    index_df = create_literal_df(
        summary_df.sparkSession, [(name,) for name in names], f"{column} string"
    )
    return index_df.join(summary_df, column, "left")


def get_unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name
