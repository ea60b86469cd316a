"""Order-dependent operations, parallelized over range-partitioned blocks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    get,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
)

from casemart.operators.counting import count_by
from casemart.operators.skew import bucket_of, find_skewed_buckets
from casemart.workspace import stage

_BLOCK_COLUMN = "_block"


def take_ordered(df: DataFrame, n: int) -> DataFrame:
    """Return the first ``n`` rows sorted by all columns, nulls last, regardless of partitioning.

    An upper bound is computed from the first column alone, so the full scan can skip most files.
    """
    first_col = col(df.columns[0])
    smallest = df.select(first_col).dropna().orderBy(first_col).take(n)
    candidates_df = (
        df.filter(first_col <= smallest[-1][0]) if 0 < n == len(smallest) else df
    )
    return candidates_df.orderBy(*map(asc_nulls_last, df.columns)).limit(n)


def with_row_number(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Add a consecutive, 1-based global row number in the given sort order."""
    blocks_df = _assign_range_blocks(df, order_by)
    block_sizes = dict(count_by(blocks_df, _BLOCK_COLUMN).collect())
    offsets = [0]
    for block_id in range(max(block_sizes, default=0)):
        offsets.append(offsets[-1] + block_sizes.get(block_id, 0))
    offset = get(lit(offsets).cast("array<long>"), col(_BLOCK_COLUMN))
    local_row_number = row_number().over(
        Window.partitionBy(_BLOCK_COLUMN).orderBy(*order_by)
    )
    return blocks_df.select((offset + local_row_number).alias(output_col), *df.columns)


def runs(
    events_df: DataFrame, key: str, order_by: Sequence[str], state_cols: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive events with the same state into one row (gaps and islands).

    Null keys are dropped and events are deduplicated. The first ``order_by`` column is the event
    time. Each output row has the key, the state, ``run`` (1-based), ``valid_from``, ``valid_to``
    (the next run's start, else null) and the event count ``n``.

    Non-skewed keys take one shuffle. Events for hot keys are range-partitioned into blocks, whose
    runs are computed in parallel and then merged across block boundaries.
    """
    events_df = events_df.dropna(subset=key).select(
        key, *order_by, struct(*state_cols).alias("_state")
    )
    skewed_buckets = list(find_skewed_buckets(events_df, [key]))
    is_hot = bucket_of([key]).isin(skewed_buckets)
    runs_df = _compute_runs_by_group(
        events_df.filter(~is_hot).repartition(key).distinct(), [key], order_by
    )
    if skewed_buckets:
        blocks_df = _assign_range_blocks(
            events_df.filter(is_hot).distinct(), [key, *order_by]
        )
        runs_df = runs_df.unionByName(
            _merge_runs_across_blocks(
                _compute_runs_by_group(blocks_df, [key, _BLOCK_COLUMN], order_by), key
            )
        )
    return runs_df.select(key, "run", "_state.*", "valid_from", "valid_to", "n")


def _assign_range_blocks(df: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    """Range-partition by ``order_by`` and add each row's partition ID as its block ID.

    The range boundaries are sampled, so the result is staged to keep the block IDs stable.
    """
    return stage(
        df.repartitionByRange(*order_by).withColumn(_BLOCK_COLUMN, spark_partition_id())
    )


def _compute_runs_by_group(
    events_df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    event_window = Window.partitionBy(*group_cols).orderBy(*order_by)
    is_run_start = ~col("_state").eqNullSafe(lag("_state").over(event_window))
    cumulative_window = event_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    run_window = Window.partitionBy(*group_cols).orderBy("run")
    return (
        events_df.withColumn(
            "run", count_if(is_run_start).over(cumulative_window).cast("int")
        )
        .groupBy(*group_cols, "run", "_state")
        .agg(F.min(order_by[0]).alias("valid_from"), count("*").alias("n"))
        .withColumn("valid_to", lead("valid_from").over(run_window))
    )


def _merge_runs_across_blocks(block_runs_df: DataFrame, key: str) -> DataFrame:
    """Renumber runs across each key's blocks, merging runs that span a block boundary."""
    block_summary_df = block_runs_df.groupBy(key, _BLOCK_COLUMN).agg(
        F.max("run").alias("runs"),
        F.min("valid_from").alias("start"),
        min_by("_state", "run").alias("first_state"),
        max_by("_state", "run").alias("last_state"),
    )
    block_window = Window.partitionBy(key).orderBy(_BLOCK_COLUMN)
    continues_run = (
        col("first_state").eqNullSafe(lag("last_state").over(block_window)).cast("int")
    )
    boundaries_df = block_summary_df.select(
        key,
        _BLOCK_COLUMN,
        (F.sum(col("runs") - continues_run).over(block_window) - col("runs")).alias(
            "runs_before"
        ),
        lead("start").over(block_window).alias("next_start"),
    )
    run_number = (col("runs_before") + col("run")).cast("int").alias("run")
    return (
        block_runs_df.join(boundaries_df, [key, _BLOCK_COLUMN])
        .groupBy(key, run_number, "_state")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.sum("n").alias("n"),
            max_by(coalesce("valid_to", "next_start"), _BLOCK_COLUMN).alias("valid_to"),
        )
    )
