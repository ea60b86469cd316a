"""Functional dependency checks and strength metrics for pairs of columns."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from casemart.operators.counting import sum_by
from casemart.operators.reshaping import create_literal_df
from casemart.session import MAX_TASK_ROWS

Pair = tuple[str, str]
Batches = Iterator[pa.RecordBatch]

# A task aggregates its buffer once it reaches this size, bounding memory regardless of row width.
_CHUNK_BYTES = 24 * 1024 * 1024


def compute_joint_counts(df: DataFrame, pairs: Sequence[Pair]) -> DataFrame:
    """Count value co-occurrences for many (determinant, dependent) column pairs at once.

    ``pair`` is an index into ``pairs``; ``given`` and ``found`` are the determinant and dependent
    values as strings. Rows with a null determinant are excluded.

    Exploding each row into one row per pair would hash every label dozens of times. Instead, each
    task dictionary-encodes its columns once and pre-aggregates the pairs in Arrow.
    """
    columns = sorted({column for pair in pairs for column in pair})
    strings_df = df.select(*(col(column).cast("string") for column in columns))
    pair_counter = _make_pair_counter(list(pairs), MAX_TASK_ROWS.get(df.sparkSession))
    partial_df = strings_df.mapInArrow(
        pair_counter, "pair int, given string, found string, n long"
    )
    return sum_by(partial_df.filter("given IS NOT NULL"), "pair", "given", "found")


def count_violations(joint_counts_df: DataFrame) -> DataFrame:
    """Count, per pair, the violating rows and determinant values with multiple dependent values.

    ``violating_rows`` is the minimum number of rows to remove for the dependency to hold.
    """
    per_value_df = joint_counts_df.groupBy("pair", "given").agg(
        F.sum("n").alias("n"), F.max("n").alias("usual")
    )
    return per_value_df.groupBy("pair").agg(
        F.sum("n").alias("rows_checked"),
        expr("count_if(usual < n) AS split_values"),
        expr("sum(n - usual) AS violating_rows"),
    )


def check_dependencies(df: DataFrame, pairs: Sequence[Pair]) -> DataFrame:
    """Report :func:`count_violations` with each pair's column names and whether it holds."""
    pairs_df = create_literal_df(
        df.sparkSession,
        [(pair_id, *pair) for pair_id, pair in enumerate(pairs)],
        "pair int, determinant string, dependent string",
    )
    violations_df = pairs_df.join(
        count_violations(compute_joint_counts(df, pairs)), "pair", "left"
    ).fillna(0)
    return violations_df.drop("pair").withColumn("holds", col("violating_rows") == 0)


def compute_dependency_strengths(joint_counts_df: DataFrame) -> DataFrame:
    """Compute Goodman and Kruskal's lambda for each pair.

    Lambda is the proportional reduction in error when predicting the dependent from the
    determinant. Unlike the violation rate, it doesn't overstate the dependency when the dependent
    is nearly constant. It is null when the dependent is constant.
    """
    baseline_df = (
        sum_by(joint_counts_df, "pair", "found")
        .groupBy("pair")
        .agg(F.max("n").alias("usual"))
    )
    strength_expr = "1 - try_divide(violating_rows, rows_checked - usual) AS strength"
    return (
        count_violations(joint_counts_df)
        .join(baseline_df, "pair")
        .selectExpr("pair", strength_expr)
    )


def _make_pair_counter(
    pairs: list[Pair], max_chunk_rows: int
) -> Callable[[Batches], Batches]:
    """Build the ``mapInArrow`` function that computes partial counts for one partition.

    It is a closure so that executors don't need this package installed.
    """
    pairs_by_columns = {}
    for pair_id, pair in enumerate(pairs):
        pairs_by_columns.setdefault(frozenset(pair), []).append((pair_id, pair))

    def read_encoded_chunk(batches: Batches) -> dict[str, pa.DictionaryArray]:
        buffer, num_rows, num_bytes = [], 0, 0
        for batch in batches:
            encoded = [column.dictionary_encode() for column in batch.columns]
            buffer.append(pa.record_batch(encoded, names=batch.column_names))
            num_rows = num_rows + batch.num_rows
            num_bytes = num_bytes + buffer[-1].nbytes
            if num_rows >= max_chunk_rows or num_bytes >= _CHUNK_BYTES:
                break
        if not num_rows:
            return {}
        chunk = pa.Table.from_batches(buffer)
        return {name: chunk[name].combine_chunks() for name in chunk.column_names}

    def count_cooccurrences(
        columns: dict[str, pa.DictionaryArray],
    ) -> tuple[dict, pa.ChunkedArray]:
        codes = pa.table(
            [column.indices for column in columns.values()], names=["a", "b"]
        )
        counts = codes.group_by(["a", "b"], use_threads=False).aggregate(
            [([], "count_all")]
        )
        values = {
            name: column.dictionary.take(counts[alias])
            for alias, (name, column) in zip("ab", columns.items())
        }
        return values, counts["count_all"]

    def count_partition(batches: Batches) -> Batches:
        while columns := read_encoded_chunk(batches):
            for names, ordered_pairs in pairs_by_columns.items():
                values, n = count_cooccurrences({name: columns[name] for name in names})
                for pair_id, (determinant, dependent) in ordered_pairs:
                    pair_ids = pa.repeat(pa.scalar(pair_id, pa.int32()), len(n))
                    counts = {
                        "pair": pair_ids,
                        "given": values[determinant],
                        "found": values[dependent],
                        "n": n,
                    }
                    yield from pa.table(counts).to_batches()
            columns.clear()

    return count_partition
