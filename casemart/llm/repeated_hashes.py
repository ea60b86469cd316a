"""Find duplicates in a very large collection of mostly unique hashes.

Grouping by hash would shuffle a row for nearly every hash and store each in two hash tables.
Instead, hashes are shuffled in arrays and then sorted so that duplicates are adjacent.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    monotonically_increasing_id,
    shiftright,
    sort_array,
)

from casemart.session import compute_task_count
from casemart.workspace import stage

# A task sorts its hashes in blocks of at most 2**_BLOCK_BITS.
_BLOCK_BITS = 20


def find_duplicate_hashes(
    rows: DataFrame,
    columns: str | Sequence[str],
    estimated_count: int,
    slot_size: int = 1 << 18,
) -> DataFrame:
    """Return a staged table of the 64-bit hashes that occur more than once across ``columns``.

    The output column is named after the first of ``columns``. ``estimated_count`` is the
    approximate number of hashes. It only controls partitioning, so that about ``slot_size`` hashes
    are compared at once. Rows with a null in any of these columns are ignored.
    """
    spark = rows.sparkSession
    slots = estimated_count // slot_size + 1
    duplicates = (
        _pack_hashes_by_slot(rows, columns, slots)
        .groupBy("slot")
        .agg(sort_array(flatten(collect_list("pack"))).alias("hashes"))
        .selectExpr("hashes", "posexplode(hashes) AS (at, hashed)")
        .filter("hashed <=> get(hashes, at - 1) AND NOT hashed <=> get(hashes, at - 2)")
        .select(col("hashed").alias(rows.select(columns).columns[0]))
    )
    n_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        compute_task_count(spark, estimated_count),
    )
    settings = {
        "spark.sql.shuffle.partitions": str(n_partitions),
        # Keep a few blocks or slots on the heap per task, then fall back to a sort that can spill.
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4",
        # Exploded rows share their array instead of copying it only under whole-stage codegen.
        "spark.sql.codegen.wholeStage": "true",
    }
    return stage(duplicates, dictionary=False, settings=settings)


def _pack_hashes_by_slot(
    rows: DataFrame, columns: str | Sequence[str], slots: int
) -> DataFrame:
    """Split each block's hashes into one ``pack`` array per ``slot``.

    A slot is a hash range, so a pack is a slice of the sorted block, located by binary search. To
    limit skew from hot keys, a pack over twice its expected size keeps at most two of each hash.
    """

    def build_slot_expr(hash_expr: str) -> str:
        return f"shiftright((shiftright({hash_expr}, 32) + {1 << 31}) * {slots}, 32)"

    occupied_expr = (
        f"array_distinct(transform(sorted, one -> {build_slot_expr('one')}))"
    )
    slots_expr = f"if(size(sorted) < {slots}, {occupied_expr}, sequence(0L, {slots - 1}L)) AS wanted"
    steps = ", ".join(str(1 << bit) for bit in range(_BLOCK_BITS, -1, -1))
    search_expr = f"(at, step) -> if({build_slot_expr('get(sorted, at + step - 1)')} < slot, at + step, at)"
    starts_expr = f"transform(wanted, slot -> aggregate(array({steps}), 0, {search_expr})) AS starts"
    length_expr = "coalesce(get(starts, at + 1), size(sorted)) - starts[at]"
    pack_expr = f"slice(sorted, starts[at] + 1, {length_expr}) AS pack"
    capped_expr = "filter(pack, (one, at) -> at < 2 OR one <> pack[at - 2])"
    return (
        _collect_sorted_blocks(rows.select(columns))
        .selectExpr("sorted", slots_expr)
        .selectExpr("*", starts_expr)
        .selectExpr("sorted", "starts", "posexplode(wanted) AS (at, slot)")
        .selectExpr("slot", pack_expr, f"size(sorted) / {slots} AS share")
        .selectExpr("slot", f"if(size(pack) > 2 * share, {capped_expr}, pack) AS pack")
    )


def _collect_sorted_blocks(rows: DataFrame) -> DataFrame:
    """Aggregate the hashes of each block of rows into one ``sorted`` array."""
    row_bits = max(_BLOCK_BITS - (len(rows.columns) - 1).bit_length(), 0)
    block_id = shiftright(monotonically_increasing_id(), row_bits).alias("block")
    # Spark uses a primitive sort only if the array's element type is non-nullable.
    hashes = array([coalesce(name, lit(0).cast("long")) for name in rows.columns])
    return (
        rows.dropna()
        .select(hashes.alias("hashes"), block_id)
        .groupBy("block")
        .agg(sort_array(flatten(collect_list("hashes"))).alias("sorted"))
    )
