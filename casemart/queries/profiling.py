"""Exact and approximate profiling queries over the raw extract."""

from pyspark.sql import DataFrame, SparkSession

from casemart.model import CODE_COLUMNS, LABEL_COLUMNS
from casemart.operators.dependencies import check_dependencies
from casemart.operators.ordering import take_ordered
from casemart.plans import design, estimates, profiling
from casemart.plans.profiling import CHART_THRESHOLD, LONG_TAILED_CODES
from casemart.queries.shared_sql import (
    INCIDENTS_WITH_DATES,
    PARSED_EXPORT,
    SQL_TYPES,
    code_counts_sql,
    union_all_sql,
)
from casemart.sources.exports import RESTORED, restore_export
from casemart.sources.sinks import write_parquet
from casemart.sources.tables import read_incidents, read_line_archive
from casemart.workspace import new_temp_path

CODE_PAIRS = [
    (determinant, dependent)
    for determinant in CODE_COLUMNS
    for dependent in (*CODE_COLUMNS, *LABEL_COLUMNS)
    if dependent != determinant
]


def _code_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.compute_frequencies(read_incidents(spark, data_dir), CODE_COLUMNS)


PREVIEW_ROWS_SQL = """
FROM incidents
ORDER BY ALL NULLS LAST LIMIT 5
"""


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five raw rows in a deterministic order."""
    return take_ordered(read_incidents(spark, data_dir), 5)


TABLE_PROFILE_SQL = "FROM " + union_all_sql(
    f"""SELECT '{name}' AS column_name, {position} AS position, '{data_type}' AS data_type,
        count(*) AS row_count, count({name}) AS non_null FROM incidents"""
    for position, (name, data_type) in enumerate(SQL_TYPES.items(), 1)
)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw column's data type and non-null count."""
    return profiling.profile_table(read_incidents(spark, data_dir))


DISTINCT_COUNTS_SQL = "FROM " + union_all_sql(
    f"SELECT '{code}' AS column_name, count(DISTINCT {code}) AS n_distinct FROM incidents"
    for code in CODE_COLUMNS
)


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct count of each code column."""
    return profiling.distinct_counts(_code_frequencies(spark, data_dir), CODE_COLUMNS)


DISTINCT_VALUES_SQL = f"SELECT column_name, value FROM {code_counts_sql('incidents')}"


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct values of each code column, including null."""
    return _code_frequencies(spark, data_dir).drop("n")


VALUE_COUNTS_SQL = f"""
FROM {code_counts_sql("incidents")} WHERE value IS NOT NULL
ORDER BY column_name, n DESC, value
"""


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency table of each code column."""
    return profiling.value_counts(_code_frequencies(spark, data_dir))


TOP_VALUES_SQL = f"""
SELECT column_name,
    row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value)::int AS rank, value, n
FROM ({VALUE_COUNTS_SQL}) QUALIFY rank <= 10
"""


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values of each code column."""
    return profiling.top_values(_code_frequencies(spark, data_dir))


FREQUENT_VALUES_SQL = f"""
FROM ({VALUE_COUNTS_SQL})
WHERE n > 500 AND column_name IN ('crime_code', 'premis_code', 'weapon_code')
ORDER BY column_name, n DESC, value
"""


def frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offence, premises and weapon codes that appear in more than 500 rows."""
    counts = profiling.compute_frequencies(
        read_incidents(spark, data_dir), LONG_TAILED_CODES
    )
    return profiling.value_counts(counts, above=CHART_THRESHOLD)


RAW_DATA_CHECK_SQL = f"""
WITH incidents AS MATERIALIZED {PARSED_EXPORT}
SELECT 'rows' AS section, NULL AS column_name, NULL AS value, count(*) AS n FROM incidents
UNION ALL SELECT 'non_null', column_name, NULL, non_null FROM ({TABLE_PROFILE_SQL})
UNION ALL SELECT 'distinct', 'case_id', NULL, count(DISTINCT case_id) FROM incidents
UNION ALL SELECT 'distinct', column_name, NULL, n_distinct FROM ({DISTINCT_COUNTS_SQL})
UNION ALL SELECT 'domain', column_name, value, NULL FROM ({DISTINCT_VALUES_SQL})
UNION ALL SELECT 'top', column_name, value, n FROM ({TOP_VALUES_SQL})
UNION ALL SELECT 'chart', * FROM ({FREQUENT_VALUES_SQL})
UNION ALL SELECT 'chart', * FROM ({VALUE_COUNTS_SQL})
    WHERE column_name IN ('area_code', 'case_status_code', 'victim_descent_code')
"""


def raw_data_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the profiling job on the export files and return the results as a single table."""
    export = restore_export(
        read_line_archive(spark, data_dir), new_temp_path(spark, "export")
    )
    return profiling.check_raw_data(spark, export, RESTORED)


COLUMN_DEPENDENCIES_SQL = "SELECT *, violating_rows = 0 AS holds FROM " + union_all_sql(
    f"""SELECT '{determinant}' AS determinant, '{dependent}' AS dependent,
        coalesce(sum(n), 0)::bigint AS rows_checked, count(*) FILTER (variants > 1) AS split_values,
        coalesce(sum(n - usual), 0)::bigint AS violating_rows
    FROM (
        SELECT sum(n) AS n, max(n) AS usual, count(*) AS variants
        FROM (SELECT {determinant}, {dependent}, count(*) AS n FROM incidents GROUP BY ALL)
        WHERE {determinant} IS NOT NULL GROUP BY {determinant}
    )""" for determinant, dependent in CODE_PAIRS
)


def column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check functional dependencies from each code column to every other code and label column."""
    return check_dependencies(read_incidents(spark, data_dir), CODE_PAIRS)


_NON_MISSING_PREDICATES = {"string": "trim({0}, ' ') <> ''", "double": "NOT isnan({0})"}

MONTHLY_COMPLETENESS_SQL = f"""
WITH dated AS MATERIALIZED {INCIDENTS_WITH_DATES}
SELECT *, missing / row_count AS missing_share FROM
""" + union_all_sql(
    f"""SELECT year, month, '{name}' AS column_name, count(*) AS row_count,
        count(*) - count({name}) FILTER ({_NON_MISSING_PREDICATES.get(data_type, "true").format(name)}) AS missing
    FROM dated GROUP BY year, month""" for name, data_type in SQL_TYPES.items()
)


def monthly_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw column's missing-value count and rate by month."""
    return profiling.monthly_completeness(read_incidents(spark, data_dir))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each raw column's cardinality per year and overall from stored yearly sketches."""
    sketches = estimates.build_yearly_sketches(read_incidents(spark, data_dir))
    stored = write_parquet(sketches, new_temp_path(spark, "output"))
    return estimates.estimate_distinct_counts(
        stored.unionByName(estimates.merge_sketches(stored, "all"))
    )


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of age and coordinates to reveal placeholder values and outliers."""
    columns = ("victim_age", "latitude", "longitude")
    return estimates.estimate_quantiles(read_incidents(spark, data_dir), columns)


def propose_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a star schema from the extract's profile, assigning each column a table and role."""
    return design.propose_star_schema(read_incidents(spark, data_dir))
