"""Lookup joins for large, possibly skewed tables.

The size of the lookup table is estimated first. If it is small it is broadcast, and the large table
isn't shuffled at all. Otherwise both are shuffled, with the large table's hot keys salted.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    try_element_at,
    xxhash64,
)

from casemart.operators.counting import total
from casemart.operators.reshaping import union_all, get_unique_column_name
from casemart.operators.skew import bucket_of, find_skewed_buckets
from casemart.session import BROADCAST_BYTES
from casemart.workspace import stage

_BYTES_PER_VALUE = 16
# Number of bits each key sets within a single 64-bit word of the Bloom filter.
_BITS_PER_KEY = 4


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Join ``rows`` to ``lookup_df`` on join keys with matching names and types.

    ``how`` is left, inner, semi or anti. A null key matches nothing, unless ``null_safe`` is set.
    Size estimation scans ``lookup_df`` an extra time, so it should be stored or staged.
    """
    return lookup_all(rows, [(lookup_df, keys)], how, null_safe=null_safe)


def lookup_all(
    rows: DataFrame,
    lookups: Sequence[tuple[DataFrame, Sequence[str]]],
    how: str = "left",
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Apply :func:`lookup` for each (table, join keys) pair in turn. One job sizes all tables."""
    for (lookup_df, keys), small in zip(
        lookups, can_broadcast([df for df, _ in lookups])
    ):
        rows = _lookup(rows, lookup_df, keys, how, null_safe, small)
    return rows


def sparse_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Run a :func:`lookup` in which few rows match, avoiding a shuffle of the rest.

    If the lookup table is too large to broadcast, a Bloom filter of its keys is broadcast instead,
    and the rows that pass it are joined exactly. This scans ``rows`` twice, so it should be stored.
    """
    if can_broadcast([lookup_df])[0]:
        return _lookup(rows, lookup_df, keys, how, null_safe, small=True)
    candidates_df, unmatched_df = _split_by_bloom_filter(rows, lookup_df, keys)
    joined_df = _lookup(candidates_df, lookup_df, keys, how, null_safe, small=False)
    return (
        union_all([joined_df, unmatched_df]) if how in ("left", "anti") else joined_df
    )


class MeasuredTable:
    """A staged table whose size is observed during the write, so lookups need no extra scan.

    ``frame`` is the staged DataFrame and ``rows`` is its row count. Aggregates passed as keyword
    arguments are computed in the same pass and stored in ``metrics``.
    """

    def __init__(self, frame: DataFrame, **metrics: Column) -> None:
        observation = Observation()
        metrics |= {"rows": count(lit(1)), "bytes": total(estimate_row_bytes(frame))}
        metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
        self.frame = stage(frame.observe(observation, *metric_exprs))
        self.metrics = observation.get
        self.rows = self.metrics["rows"]
        self._small = self.metrics["bytes"] <= BROADCAST_BYTES.get(frame.sparkSession)

    def lookup(
        self, rows: DataFrame, keys: Sequence[str], how: str = "left", **aliases: str
    ) -> DataFrame:
        """Run a :func:`lookup` of ``rows`` in this table, renaming its columns per ``aliases``."""
        lookup_df = self.frame.toDF(
            *(aliases.get(name, name) for name in self.frame.columns)
        )
        return _lookup(rows, lookup_df, keys, how, False, self._small)


def can_broadcast(dfs: Sequence[DataFrame]) -> list[bool]:
    """Check whether each DataFrame's uncompressed size is within the broadcast threshold."""
    threshold = BROADCAST_BYTES.get(dfs[0].sparkSession)
    row_sizes_df = union_all(
        df.select(lit(i).alias("table"), estimate_row_bytes(df).alias("bytes"))
        for i, df in enumerate(dfs)
    )
    size_exprs = [
        f"coalesce(sum(bytes) FILTER (WHERE table = {i}), 0)" for i in range(len(dfs))
    ]
    return [size <= threshold for size in row_sizes_df.selectExpr(*size_exprs).first()]


def join_on(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Equi-join two DataFrames, keeping the left side's key columns in their original positions."""
    aliases = {key: get_unique_column_name(left_df, f"_right_{key}") for key in keys}
    operator = "<=>" if null_safe else "="
    condition = " AND ".join(
        f"`{key}` {operator} `{alias}`" for key, alias in aliases.items()
    )
    joined_df = left_df.join(right_df.withColumnsRenamed(aliases), expr(condition), how)
    return joined_df.drop(*aliases.values())


def _lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    null_safe: bool,
    small: bool,
) -> DataFrame:
    if how not in ("left", "inner", "semi", "anti"):
        raise ValueError(f"A lookup is a left, inner, semi or anti join, not {how!r}")
    if small:
        return join_on(rows, broadcast(lookup_df), keys, how, null_safe=null_safe)
    return _salted_join(rows, lookup_df, keys, how, null_safe)


def estimate_row_bytes(df: DataFrame) -> Column:
    """Build an expression that estimates a row's in-memory size in a broadcast, in bytes."""
    size_exprs = [f"{_BYTES_PER_VALUE * len(df.columns)}L"]
    for name, dtype in df.dtypes:
        if dtype.startswith(("string", "binary", "array", "map", "struct")):
            size_exprs.append(f"coalesce(octet_length(CAST(`{name}` AS string)), 0)")
    return expr(" + ".join(size_exprs))


def _split_by_bloom_filter(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches in ``lookup_df`` and definite non-matches."""
    max_words = BROADCAST_BYTES.get(rows.sparkSession) // (2 * _BYTES_PER_VALUE)
    num_words = max(1, min(max_words, lookup_df.count() // 4))
    key_hash = xxhash64(*keys)
    word_index = pmod(shiftright(key_hash, 6 * _BITS_PER_KEY), lit(num_words))
    shifts = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    bit_masks = (call_function("shiftleft", expr("1L"), shift) for shift in shifts)
    key_mask = reduce(lambda a, b: a.bitwiseOR(b), bit_masks)
    word_col = get_unique_column_name(rows, "_word")
    mask_col = get_unique_column_name(rows, "_mask")
    bloom_df = lookup_df.groupBy(word_index.alias(word_col)).agg(
        bit_or(key_mask).alias(mask_col)
    )
    joined_df = rows.withColumn(word_col, word_index).join(
        broadcast(bloom_df), word_col, "left"
    )
    might_match = col(mask_col).bitwiseAND(key_mask).eqNullSafe(key_mask)
    return joined_df.filter(might_match).drop(word_col, mask_col), joined_df.filter(
        ~might_match
    ).drop(word_col, mask_col)


def _salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    null_safe: bool,
) -> DataFrame:
    """Run a shuffle join that salts hot keys and replicates only their lookup rows.

    The salt is derived from the row's input partition ID. It also spreads exact duplicates, and
    unlike a random salt it is deterministic across task retries.
    """
    skewed_buckets = find_skewed_buckets(rows, keys)
    if not skewed_buckets:
        return join_on(rows, lookup_df.hint("merge"), keys, how, null_safe=null_safe)
    num_salts_by_bucket = map_from_arrays(
        lit(list(skewed_buckets)).cast("array<long>"),
        lit(list(skewed_buckets.values())),
    )
    num_salts = coalesce(try_element_at(num_salts_by_bucket, bucket_of(keys)), lit(1))
    salt_col = get_unique_column_name(rows, "_salt")
    salted_df = rows.withColumn(salt_col, pmod(spark_partition_id(), num_salts))
    replicated_df = lookup_df.withColumn(
        salt_col, explode(sequence(lit(0), num_salts - 1))
    )
    joined_df = join_on(
        salted_df,
        replicated_df.hint("merge"),
        [*keys, salt_col],
        how,
        null_safe=null_safe,
    )
    return joined_df.drop(salt_col)
