"""Approximate profiling with mergeable sketches, for columns with too many values to count exactly.

Each scan task produces one sketch per column. Large tables have many tasks, so sketches are merged
in two stages, first within task groups, to avoid a single task having to read them all.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    posexplode,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    year,
)

from casemart.operators.reshaping import unpivot_rows, reindex_summary
from casemart.plans.star import with_date

TASKS_PER_MERGE = 1000

# 2**14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
HLL_PRECISION = 14

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
# KLL sketch size. The normalized rank error is at most 0.02%, with 99% confidence.
QUANTILE_SKETCH_SIZE = 16_384


def hash_for_sketch(name: str) -> Column:
    """Hash each non-null value, because HLL sketches skip empty strings and reject doubles."""
    return when(isnotnull(name), xxhash64(name))


def build_yearly_sketches(incidents: DataFrame) -> DataFrame:
    """Build a non-null count and an HLL sketch per ``period`` (a year, or 'undated') and column."""
    columns = incidents.columns
    period = coalesce(year("date").cast("string"), lit("undated")).alias("period")
    hashed = with_date(incidents).select(
        period, *(hash_for_sketch(name).alias(name) for name in columns)
    )
    sketches = {name: hll_sketch_agg(name, HLL_PRECISION) for name in columns}
    return _union_sketches_by_period(
        _sketch_by_task_group(hashed, ["period"], sketches), col("period")
    )


def merge_sketches(
    sketches: DataFrame, name: str, periods: Sequence[str] = ()
) -> DataFrame:
    """Merge the given periods (all by default) into one period. Shared values are counted once."""
    selected = sketches.filter(col("period").isin(*periods)) if periods else sketches
    return _union_sketches_by_period(selected, lit(name))


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Replace each sketch with its approximate distinct count."""
    return sketches.withColumn("n_distinct", hll_sketch_estimate("sketch")).drop(
        "sketch"
    )


def estimate_quantiles(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate quantiles of each column's ``n`` finite values, without interpolation."""
    values = {name: col(name).cast("double") for name in columns}
    finite = [
        when(F.abs(value) < float("inf"), value).alias(c) for c, value in values.items()
    ]
    sketches = {
        name: kll_sketch_agg_double(name, QUANTILE_SKETCH_SIZE) for name in columns
    }
    probabilities = lit([percentile / 100 for percentile in percentiles])
    merged = (
        _sketch_by_task_group(df.select(finite), [], sketches)
        .filter("non_null > 0")
        .groupBy("column_name")
        .agg(
            F.sum("non_null").alias("n"),
            kll_sketch_get_quantile_double(
                kll_merge_agg_double("sketch"), probabilities
            ).alias("at"),
        )
    )
    return (
        reindex_summary(merged, "column_name", columns)
        .select("*", posexplode(lit(list(percentiles))).alias("index", "percent"))
        .selectExpr(
            "column_name", "percent", "zeroifnull(n) AS n", "at[index] AS value"
        )
    )


def _sketch_by_task_group(
    df: DataFrame, keys: list[str], sketches: dict[str, Column]
) -> DataFrame:
    """Compute a ``non_null`` count and a ``sketch`` by ``keys``, task group and ``column_name``."""
    task_group = floor(spark_partition_id() / TASKS_PER_MERGE)
    summaries = (
        struct(count(name).alias("non_null"), sketch.alias("sketch")).alias(name)
        for name, sketch in sketches.items()
    )
    wide = (
        df.withColumn("_task_group", task_group)
        .groupBy(*keys, "_task_group")
        .agg(*summaries)
    )
    by_column = ({"column_name": lit(name), "summary": col(name)} for name in sketches)
    return unpivot_rows(wide, by_column, keys).select(*keys, "column_name", "summary.*")


def _union_sketches_by_period(sketches: DataFrame, period: Column) -> DataFrame:
    return sketches.groupBy(period.alias("period"), "column_name").agg(
        F.sum("non_null").alias("non_null"), hll_union_agg("sketch").alias("sketch")
    )
