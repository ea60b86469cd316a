"""Association analysis: victim ages by offence, area-offence lift, and frequent pattern mining."""

from collections.abc import Sequence
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    map_from_arrays,
    try_element_at,
    when,
)

from casemart.model import MAX_AGE
from casemart.operators.counting import count_by, sum_by, total
from casemart.operators.ordering import with_row_number
from casemart.plans.profiling import compute_frequencies
from casemart.workspace import stage

PATTERN_COLUMNS = (
    "area_code",
    "crime_code",
    "premis_code",
    "weapon_code",
    "case_status_code",
)

_QUARTILES = {"q1_age": 1, "median_age": 2, "q3_age": 3}


def summarize_victim_ages(incidents: DataFrame) -> DataFrame:
    """Compute the mean and exact quartiles of valid victim ages per offence and sex.

    The statistics come from a histogram, which has one row per age regardless of group size.
    """
    group_cols = ("crime_code", "victim_sex")
    age, n = col("age"), col("n")
    valid_age = when(col("victim_age").between(1, MAX_AGE), col("victim_age"))
    window = Window.partitionBy(*group_cols)
    valid_count = F.sum(when(age.isNotNull(), n))
    histogram = count_by(incidents, *group_cols, valid_age.alias("age")).withColumns(
        {
            "up_to_age": valid_count.over(window.orderBy(age)),
            "known": valid_count.over(window),
        }
    )
    return histogram.groupBy(*group_cols).agg(
        total(n).alias("n"),
        total(n, age.isNotNull()).alias("n_known"),
        (F.sum(age * n) / valid_count).alias("mean_age"),
        *(
            F.min(when(col("up_to_age") * 4 >= col("known") * quartile, age)).alias(
                name
            )
            for name, quartile in _QUARTILES.items()
        ),
    )


def area_crime_lift(incidents: DataFrame) -> DataFrame:
    """Compute lift per area and offence: observed count over the count expected if independent.

    Pairs with no incidents are included. The cross join is built by numbering the areas and
    exploding each offence over those numbers, so neither side is broadcast or collected.
    """
    keys = ["area_code", "crime_code"]
    counts = stage(count_by(incidents.dropna(subset=keys), *keys))
    areas = with_row_number(sum_by(counts, "area_code"), ["area_code"], "place")
    n_areas, row_count = areas.agg(count("*"), total("n")).first()
    crimes = sum_by(counts, "crime_code").selectExpr(
        "crime_code",
        "n AS of_crime",
        f"explode(sequence(1L, {max(n_areas, 1)}L)) AS place",
    )
    expected = col("n").cast("double") * col("of_crime") / row_count
    return (
        crimes.join(areas, "place")
        .select(*keys, expected.alias("expected"))
        .join(counts, keys, "left")
        .fillna(0, ["n"])
        .selectExpr(*keys, "n", "expected", "n / expected AS lift")
    )


def find_frequent_patterns(
    df: DataFrame,
    columns: Sequence[str] = PATTERN_COLUMNS,
    support_denominator: int = 500,
) -> DataFrame:
    """Find itemsets of two or more values with support of at least ``1 / support_denominator``.

    A null in the result is a wildcard. ``lift`` is a pattern's ``support`` divided by the support
    expected if its values were independent. Only frequent values can appear in a frequent pattern,
    and each column has at most ``support_denominator`` of them. Infrequent values are set to null
    first to prune the long tails.
    """
    row_count, supports = _find_frequent_values(df, columns, support_denominator)
    pruned_cols = [when(isnotnull(supports[c]), col(c)).alias(c) for c in columns]
    # Encode each subset of the columns as a bitmask.
    subset_masks = [mask for mask in range(2 ** len(columns)) if mask.bit_count() > 1]
    null_mask = " + ".join(
        f"if({c} IS NULL, {2**bit}, 0)" for bit, c in enumerate(columns)
    )
    items = [
        f"if(getbit(subset, {bit}) = 1, {c}, NULL) AS {c}"
        for bit, c in enumerate(columns)
    ]
    candidates = (
        count_by(df, *pruned_cols)
        .withColumn("subset", explode(lit(subset_masks)))
        .filter(f"subset & ({null_mask}) = 0")
        .selectExpr(*items, "bit_count(subset) AS size", "n")
    )
    expected_support = reduce(
        mul, (coalesce(supports[column], lit(1.0)) for column in columns)
    )
    return (
        sum_by(candidates, *columns, "size")
        .filter(col("n") * support_denominator >= row_count)
        .withColumn("support", col("n") / row_count)
        .withColumn("lift", col("support") / expected_support)
    )


def _find_frequent_values(
    df: DataFrame, columns: Sequence[str], support_denominator: int
) -> tuple[int, dict[str, Column]]:
    """Return the row count and a support expression per column, null for infrequent values."""
    row_count = df.count()
    is_frequent = isnotnull("value") & (col("n") * support_denominator >= row_count)
    frequent = (
        compute_frequencies(df, columns)
        .filter(is_frequent)
        .orderBy(desc("n"))
        .collect()
    )
    dtypes, supports = dict(df.dtypes), {}
    for column in columns:
        column_rows = [row for row in frequent if row.column_name == column]
        values = lit([row.value for row in column_rows]).cast(
            f"array<{dtypes[column]}>"
        )
        fractions = lit([row.n / row_count for row in column_rows]).cast(
            "array<double>"
        )
        supports[column] = try_element_at(
            map_from_arrays(values, fractions), col(column)
        )
    return row_count, supports
