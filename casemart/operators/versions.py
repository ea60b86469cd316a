"""Deduplication and change detection for versioned, keyed records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, max_by, struct

from casemart.operators.counting import total
from casemart.operators.joins import join_on, estimate_row_bytes
from casemart.session import BROADCAST_BYTES
from casemart.workspace import stage

# Up to this many keys are pushed down as an IN list. Larger batches use a min/max range filter.
_MAX_IN_LIST_KEYS = 200


def latest(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the latest full record for each key. Each task deduplicates before the shuffle."""
    value_cols = [column for column in df.columns if column not in keys]
    latest_record = max_by(struct(*value_cols), struct(*order_by)).alias("_record")
    return (
        df.groupBy(*keys)
        .agg(latest_record)
        .select(*keys, "_record.*")
        .select(*df.columns)
    )


def get_newer_versions(
    batch_df: DataFrame, existing_df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key in the batch, if newer than all existing versions.

    ``previous`` holds the existing version it replaces, and is null for a new key. Replayed and
    stale records are dropped, so applying the result is idempotent and safe out of order.
    """
    incoming_df = stage(latest(batch_df, [key], order_by))
    previous_df = latest(
        prune_by_batch_keys(existing_df, incoming_df, [key]), [key], order_by
    )
    joined_df = incoming_df.join(
        previous_df.select(key, struct("*").alias("previous")), key, "left"
    )
    is_newer = struct(*order_by) > struct(
        *(f"previous.{column}" for column in order_by)
    )
    return joined_df.filter(col("previous").isNull() | is_newer)


def get_new_records(
    batch_df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct batch rows whose keys aren't stored yet, using null-safe equality."""
    existing_keys_df = prune_by_batch_keys(existing_df.select(*keys), batch_df, keys)
    return join_on(batch_df.distinct(), existing_keys_df, keys, "anti", null_safe=True)


def prune_by_batch_keys(
    existing_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prune a stored table to a superset of the rows that match the batch's keys.

    A predicate on the first key is pushed down to the scan, which skips non-matching files and
    pages. A small batch is also semi-joined on all keys, so a later join doesn't shuffle the rest.
    """
    batch_keys_df = batch_df.select(*keys)
    key = col(keys[0])
    aggs = (
        total(estimate_row_bytes(batch_keys_df)),
        count("*"),
        count(key),
        F.min(key),
        F.max(key),
    )
    num_bytes, num_rows, num_non_null, min_key, max_key = batch_keys_df.agg(
        *aggs
    ).first()
    if num_rows <= _MAX_IN_LIST_KEYS:
        predicate = key.isin(
            [value for (value,) in batch_keys_df.select(key).dropna().collect()]
        )
    else:
        predicate = key.between(min_key, max_key)
    existing_df = existing_df.filter(
        predicate | key.isNull() if num_non_null < num_rows else predicate
    )
    if num_bytes > BROADCAST_BYTES.get(existing_df.sparkSession):
        return existing_df
    # Plain equality gives a smaller broadcast, which a later lookup on the same keys reuses.
    may_have_nulls = num_non_null < num_rows or len(keys) > 1
    return join_on(
        existing_df, broadcast(batch_keys_df), keys, "semi", null_safe=may_have_nulls
    )
