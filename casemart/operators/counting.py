"""Grouped counts, subtotals and top-k rankings. The count column is always named ``n``."""

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    grouping_id,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
)

from casemart.operators.reshaping import unpivot_rows
from casemart.workspace import stage

ColumnSet = tuple[str, ...]


def count_by(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Count the rows in each group. Null keys form their own group."""
    return df.groupBy(*keys).agg(count("*").alias("n"))


def sum_by(counts_df: DataFrame, *keys: str | Column) -> DataFrame:
    """Re-aggregate counts to a coarser grain by summing ``n``."""
    return counts_df.groupBy(*keys).agg(F.sum("n").alias("n"))


def total(column: str | Column, condition: Column | None = None) -> Column:
    """Build an aggregate that sums the rows matching ``condition``, or is 0 if there are none."""
    column = col(column) if isinstance(column, str) else column
    return coalesce(
        F.sum(column if condition is None else when(condition, column)), lit(0)
    )


def most_frequent(column: str) -> Column:
    """Build an aggregate for the non-null value with the highest ``n``; ties go to the smallest."""
    sort_key = when(col(column).isNotNull(), struct(-col("n"), column))
    return F.min(sort_key)[column]


def count_sets(
    df: DataFrame, column_sets: Sequence[ColumnSet]
) -> dict[ColumnSet, DataFrame]:
    """Eagerly compute :func:`count_by` for several column sets in one scan and one shuffle.

    Unlike grouping sets, which pad every set to all columns, the sets share slot columns of the
    same type. This keeps the grouping key as narrow as the widest set.
    """
    dtypes, column_sets = dict(df.dtypes), list(dict.fromkeys(column_sets))
    slot_maps = [_assign_slots(columns, dtypes) for columns in column_sets]
    null_slots = {
        slot: lit(None).cast(dtypes[column])
        for slot_map in slot_maps
        for column, slot in slot_map.items()
    }
    projections = (
        {
            "_set": lit(set_id),
            **null_slots,
            **{slot: col(name) for name, slot in slot_map.items()},
        }
        for set_id, slot_map in enumerate(slot_maps)
    )
    counts_df = stage(count_by(unpivot_rows(df, projections), "_set", *null_slots))
    return {
        columns: counts_df.filter(f"_set = {set_id}")
        .select(*slot_map.values(), "n")
        .toDF(*columns, "n")
        for set_id, (columns, slot_map) in enumerate(zip(column_sets, slot_maps))
    }


def _assign_slots(columns: ColumnSet, dtypes: Mapping[str, str]) -> dict[str, str]:
    """Map each column to a shared slot, by its type and its position among columns of that type."""
    distinct_types = sorted(set(dtypes.values()))
    slot_counts = Counter()
    slots = {}
    for column in columns:
        type_id = distinct_types.index(dtypes[column])
        slots[column] = f"_slot_{type_id}_{slot_counts[type_id]}"
        slot_counts[type_id] += 1
    return slots


def rollup_counts(counts_df: DataFrame, *keys: str) -> DataFrame:
    """Roll up counts, with a subtotal for each prefix of the keys.

    ``level`` is the grouping ID: one bit set per rolled-up key, with the first key as the most
    significant bit. It distinguishes subtotals from null keys.
    """
    return counts_df.rollup(*keys).agg(*_level_and_sum_aggs())


def cube_counts(counts_df: DataFrame, *keys: str) -> DataFrame:
    """Compute a subtotal for each subset of the keys, with ``level`` as in a rollup."""
    return counts_df.cube(*keys).agg(*_level_and_sum_aggs())


def _level_and_sum_aggs() -> tuple[Column, Column]:
    return grouping_id().cast("int").alias("level"), F.sum("n").alias("n")


def label_nulls(df: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    """Cast the given columns to string and fill nulls with each column's label."""
    return df.withColumns(
        {
            column: coalesce(col(column).cast("string"), lit(label))
            for column, label in labels.items()
        }
    )


def top_k(counts_df: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` highest counts without a full sort, breaking ties by the other columns."""
    return counts_df.orderBy(
        desc("n"), *(name for name in counts_df.columns if name != "n")
    ).limit(k)


def ranked_top_k(counts_df: DataFrame, k: int) -> DataFrame:
    """Return the :func:`top_k` rows with a 1-based ``rank``."""
    entry = struct(-col("n"), struct("*").alias("row"))
    sorted_df = top_k(counts_df, k).agg(
        sort_array(collect_list(entry)).alias("entries")
    )
    return sorted_df.select(posexplode("entries")).selectExpr(
        "pos + 1 AS rank", "col.row.*"
    )


def rank_within(
    counts_df: DataFrame, group_cols: Sequence[str], tie_breaker: str
) -> DataFrame:
    """Add a 1-based ``rank`` by descending count within each group, without ties.

    A filter on the rank is also applied before the shuffle, so large groups don't cause task skew.
    """
    window = Window.partitionBy(*group_cols).orderBy(desc("n"), tie_breaker)
    return counts_df.withColumn("rank", row_number().over(window))
