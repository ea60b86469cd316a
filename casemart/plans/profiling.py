"""Exact data profiling: non-null counts, key uniqueness and code column distributions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    get,
    isnotnull,
    least,
    lit,
    posexplode,
    try_divide,
    when,
)

from casemart.model import CODE_COLUMNS, EXPORT_HEADERS, INCIDENT_COLUMNS, TABLE_KEYS
from casemart.operators.counting import count_by, rank_within
from casemart.operators.reshaping import (
    create_literal_df,
    unpivot_as_strings,
    union_all,
    reindex_summary,
)
from casemart.plans.star import with_month
from casemart.sources.exports import (
    STANDARD,
    Dialect,
    ExportReader,
    read_export,
    with_file_header,
)
from casemart.workspace import leaves_only_its_result, stage

TOP_VALUES = 10

# These high-cardinality columns are only charted for values with a count above the threshold.
LONG_TAILED_CODES = ("crime_code", "premis_code", "weapon_code")
CHART_THRESHOLD = 500


def profile_table(df: DataFrame) -> DataFrame:
    """Return each column's position, data type and non-null count, with the total row count."""
    counts = df.agg(
        count("*").alias("row_count"), array(*map(count, df.columns)).alias("non_null")
    )
    names, dtypes = (lit(list(values)) for values in zip(*df.dtypes))
    return counts.select(
        "row_count", posexplode("non_null").alias("index", "non_null")
    ).select(
        get(names, "index").alias("column_name"),
        (col("index") + 1).alias("position"),
        get(dtypes, "index").alias("data_type"),
        "row_count",
        "non_null",
    )


def check_key_uniqueness(df: DataFrame, key: str, by: Sequence[str] = ()) -> DataFrame:
    """Check whether a key is unique, overall or per group. Null keys don't count as duplicates."""
    counts = df.groupBy(*by).agg(
        count("*").alias("row_count"),
        count(key).alias("non_null"),
        count_distinct(key).alias("distinct_keys"),
    )
    return counts.withColumn("is_unique", col("distinct_keys") == col("non_null"))


def count_star_rows_and_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows and distinct keys in each table of a star schema."""
    keys = union_all(
        df.selectExpr(f"'{name}' AS table_name", f"string({TABLE_KEYS[name]}) AS key")
        for name, df in tables.items()
    )
    counts = reindex_summary(
        check_key_uniqueness(keys, "key", by=["table_name"]), "table_name", list(tables)
    )
    return counts.select("table_name", "row_count", "distinct_keys").fillna(0)


def compute_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per ``column_name`` and ``value`` (as a string, including null) in one scan.

    The functions below take this frequency table as input, so they can share a single scan.
    """
    return count_by(unpivot_as_strings(df, columns), "column_name", "value")


def value_counts(counts: DataFrame, above: int = 0) -> DataFrame:
    """Return each column's non-null values with a count over ``above``, most frequent first."""
    frequent = counts.filter(isnotnull("value") & (col("n") > above))
    return frequent.orderBy("column_name", desc("n"), "value")


def top_values(counts: DataFrame, k: int = TOP_VALUES) -> DataFrame:
    """Return the ``k`` most frequent non-null values of each column."""
    ranked = rank_within(counts.filter("value IS NOT NULL"), ["column_name"], "value")
    return ranked.filter(col("rank") <= k).select("column_name", "rank", "value", "n")


def distinct_counts(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the distinct non-null values of each column."""
    cardinalities = counts.groupBy("column_name").agg(
        count("value").alias("n_distinct")
    )
    return reindex_summary(cardinalities, "column_name", columns).fillna(0)


def compute_drift(
    old_counts: DataFrame, new_counts: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Measure per-column distribution drift between two frequency tables.

    ``distance`` is the total variation distance, from 0 (identical distributions) to 1 (disjoint).
    It is null if either side is empty.
    """
    combined = old_counts.selectExpr("*", "n AS old", "0L AS new").unionByName(
        new_counts.selectExpr("*", "0L AS old", "n AS new")
    )
    paired_counts = combined.groupBy("column_name", "value").agg(
        F.sum("old").alias("old"), F.sum("new").alias("new")
    )
    totals = paired_counts.groupBy("column_name").agg(
        F.sum("old").alias("all_old"), F.sum("new").alias("all_new")
    )
    drift = (
        paired_counts.join(totals, "column_name")
        .withColumn(
            "gap", F.abs(try_divide("old", "all_old") - try_divide("new", "all_new"))
        )
        .groupBy("column_name")
        .agg(
            least(F.sum("gap") / 2, when(count("gap") > 0, 1.0)).alias("distance"),
            expr("count_if(value IS NOT NULL AND old = 0) AS new_values"),
            expr("count_if(value IS NOT NULL AND new = 0) AS absent_values"),
        )
    )
    return reindex_summary(drift, "column_name", columns).fillna(
        0, ["new_values", "absent_values"]
    )


def monthly_completeness(incidents: DataFrame) -> DataFrame:
    """Compute the count and share of missing values (null, NaN or blank) per month and column."""
    missing_predicates = {
        "string": "{0} IS NULL OR trim({0}) = ''",
        "double": "{0} IS NULL OR isnan({0})",
    }
    missing_counts = [
        count_if(expr(missing_predicates.get(dtype, "{0} IS NULL").format(name))).alias(
            name
        )
        for name, dtype in incidents.dtypes
    ]
    return (
        with_month(incidents)
        .groupBy("year", "month")
        .agg(count("*").alias("row_count"), *missing_counts)
        .unpivot(
            ["year", "month", "row_count"], incidents.columns, "column_name", "missing"
        )
        .select("year", "month", "column_name", "row_count", "missing")
        .withColumn("missing_share", col("missing") / col("row_count"))
    )


def check_raw_data(
    spark: SparkSession,
    input_path: str,
    dialect: Dialect = STANDARD,
    reader: ExportReader = read_export,
) -> DataFrame:
    """Profile export files with :func:`findings` and list their ``unexpected`` columns."""
    dialect = with_file_header(spark, input_path, dialect)
    profile = findings(reader(spark, input_path, dialect).select(*INCIDENT_COLUMNS))
    extra_columns = [
        name for name in dialect.field_names if name not in EXPORT_HEADERS.values()
    ]
    unexpected = [("unexpected", name) for name in extra_columns]
    return union_all(
        [
            profile,
            create_literal_df(spark, unexpected, "section string, column_name string"),
        ]
    )


@leaves_only_its_result
def findings(incidents: DataFrame) -> DataFrame:
    """Profile an extract and return the results as one DataFrame, labelled by ``section``.

    ``rows`` and ``non_null`` hold row and non-null counts, ``distinct`` the distinct counts of case
    IDs and codes, ``domain`` every code, ``top`` the most frequent codes and ``chart`` the counts
    to plot. The extract is scanned once.
    """
    incidents = stage(incidents)
    profile = stage(profile_table(incidents))
    counts = stage(compute_frequencies(incidents, CODE_COLUMNS))
    case_count = incidents.selectExpr(
        "'case_id' AS column_name", "count(DISTINCT case_id) AS n"
    )
    is_charted = ~col("column_name").isin(*LONG_TAILED_CODES) | (
        col("n") > CHART_THRESHOLD
    )
    sections = {
        "rows": profile.filter("position = 1").selectExpr("row_count AS n"),
        "non_null": profile.selectExpr("column_name", "non_null AS n"),
        "distinct": case_count.union(distinct_counts(counts, CODE_COLUMNS)),
        "domain": counts.drop("n"),
        "top": top_values(counts).drop("rank"),
        "chart": counts.filter(isnotnull("value") & is_charted),
    }
    section_dfs = (
        df.withColumn("section", lit(section)) for section, df in sections.items()
    )
    return union_all(section_dfs).select("section", "column_name", "value", "n")
