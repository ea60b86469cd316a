"""Skew detection: find a table's hot keys without shuffling all of its keys.

Rows are counted by key hash into a fixed number of buckets, which every task can aggregate in
memory. A hot key always makes its bucket hot, so there are no false negatives, and the other keys
that collide with a hot bucket are only a small fraction of the table.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, lit, pmod, struct, when, xxhash64

from casemart.operators.counting import count_by, total
from casemart.session import MIN_TASK_ROWS, compute_task_count
from casemart.workspace import stage

NUM_BUCKETS = 2**15


def bucket_of(keys: Sequence[str]) -> Column:
    return pmod(xxhash64(*keys), lit(NUM_BUCKETS))


def find_skewed_buckets(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map each bucket that would overload a shuffle partition to the number of splits it needs.

    The result has at most as many entries as the session has shuffle partitions.
    """
    spark = df.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    min_rows = MIN_TASK_ROWS.get(spark)
    bucket, n = col("bucket"), col("n")
    bucket_counts_df = count_by(df, bucket_of(keys).alias("bucket"))
    candidates_agg = collect_list(when(n > min_rows, struct(bucket, n)))
    total_rows, candidates = bucket_counts_df.agg(total(n), candidates_agg).first()
    target_rows = total_rows / min(num_partitions, NUM_BUCKETS // 8)
    return {
        row.bucket: math.ceil(4 * row.n / target_rows)
        for row in candidates
        if row.n > target_rows
    }


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate the keys of a stored table with few duplicates, bounding the keys per task.

    A plain ``distinct`` makes every scan task hold all its keys for a partial aggregation that
    removes almost nothing. Here only hot keys are deduplicated before the shuffle.
    """
    keys_df = df.select(*keys)
    num_tasks = compute_task_count(df.sparkSession, df.count())
    is_hot = bucket_of(keys).isin(list(find_skewed_buckets(keys_df, keys)))
    non_skewed_df = keys_df.filter(~is_hot).repartition(num_tasks, *keys)
    return non_skewed_df.distinct().union(keys_df.filter(is_hot).distinct())


def find_heavy_hitters(df: DataFrame, keys: Sequence[str], one_in: int) -> DataFrame:
    """Return keys with at least ``1 / one_in`` of the rows, with exact ``n`` and the row ``total``.

    The first scan finds the hot buckets, of which there are at most ``one_in``. The second counts
    only the keys in those buckets.
    """
    bucket_counts_df = stage(count_by(df, bucket_of(keys).alias("bucket")))
    total_rows = bucket_counts_df.agg(total("n")).first()[0]
    is_hot = col("n") * one_in >= total_rows
    hot_buckets = [row.bucket for row in bucket_counts_df.filter(is_hot).collect()]
    key_counts_df = count_by(df.filter(bucket_of(keys).isin(hot_buckets)), *keys)
    return key_counts_df.filter(is_hot).withColumn(
        "total", lit(total_rows).cast("long")
    )
