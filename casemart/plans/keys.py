"""Enforce unique keys through conformed dimensions, case deduplication or surrogate keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, when

from casemart.model import (
    DIMENSIONS,
    FACT_COLUMNS,
    FACT_TABLE,
    LABEL_COLUMNS,
    Dimension,
)
from casemart.operators.counting import count_by, most_frequent
from casemart.operators.joins import lookup_all, sparse_lookup
from casemart.operators.ordering import with_row_number
from casemart.plans.integrity import find_duplicate_case_ids
from casemart.plans.publishing import get_table_folder
from casemart.plans.star import build_code_dimensions, unpivot_dimensions, fact_rows
from casemart.session import run_concurrently
from casemart.sources.sinks import write_parquet


def build_conformed_dimensions(incidents: DataFrame) -> DataFrame:
    """Return each code with its most frequent label and the number of rows relabelled to it."""
    entries = unpivot_dimensions(incidents).filter("code IS NOT NULL")
    top_label_count = F.max(when(isnotnull("label"), col("n")))
    return (
        count_by(entries, "dimension", "code", "label")
        .groupBy("dimension", "code")
        .agg(
            most_frequent("label").alias("label"),
            F.sum("n").alias("n"),
            coalesce(F.sum("n") - top_label_count, lit(0)).alias("n_relabelled"),
        )
    )


def deduplicate_cases(incidents: DataFrame) -> DataFrame:
    """Return the fact row with the fewest nulls for each case ID, along with the case's row count.

    Rows are kept intact. Ties are broken column by column, ascending with nulls last, so the result
    is independent of input order. Only rows with duplicate case IDs are shuffled.
    """
    columns = [column for column in FACT_COLUMNS if column != "case_id"]
    null_count = " + ".join(f"int({column} IS NULL)" for column in columns)
    nulls_last = ", ".join(f"{column} IS NULL, {column}" for column in columns)
    rows_with_id = incidents.filter("case_id IS NOT NULL")
    duplicate_ids = find_duplicate_case_ids(incidents)
    unique_cases = fact_rows(
        sparse_lookup(rows_with_id, duplicate_ids, ["case_id"], "anti")
    )
    return unique_cases.selectExpr("*", "1L AS n_rows").union(
        fact_rows(sparse_lookup(rows_with_id, duplicate_ids, ["case_id"], "semi"))
        .selectExpr("case_id", f"struct({null_count}, {nulls_last}) AS entry")
        .groupBy("case_id")
        .agg(F.min("entry").alias("best"), count("*").alias("n_rows"))
        .select("case_id", *(f"best.{column}" for column in columns), "n_rows")
    )


def write_surrogate_key_star(
    incidents: DataFrame, output_path: str
) -> dict[str, DataFrame]:
    """Write the six dimensions and the fact table with surrogate keys. Returns the stored tables.

    Every distinct code-label pair gets a key, including pairs with nulls, so each fact row matches
    exactly one row in each dimension.
    """
    pairs = build_code_dimensions(incidents)

    def write_dimension(dimension: Dimension) -> DataFrame:
        keyed = with_row_number(
            pairs[dimension], dimension.columns, dimension.surrogate_key
        )
        return write_parquet(
            keyed, f"{output_path}/{get_table_folder(dimension.table)}"
        )

    dimension_tables = dict(
        zip(
            DIMENSIONS,
            run_concurrently(incidents.sparkSession, write_dimension, DIMENSIONS),
        )
    )
    lookups = [
        (table, dimension.columns) for dimension, table in dimension_tables.items()
    ]
    fact = lookup_all(
        fact_rows(incidents, *LABEL_COLUMNS), lookups, null_safe=True
    ).select(
        "case_id", "date_key", *(dimension.surrogate_key for dimension in DIMENSIONS)
    )
    return {
        **{dimension.table: table for dimension, table in dimension_tables.items()},
        FACT_TABLE: write_parquet(
            fact, f"{output_path}/{get_table_folder(FACT_TABLE)}"
        ),
    }
