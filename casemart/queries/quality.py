"""Key integrity and data quality checks for the star schema, and tables with unique keys."""

from pyspark.sql import DataFrame, SparkSession

from casemart.model import DATE_TABLE, DIMENSIONS, FACT_COLUMNS, FACT_TABLE, TABLE_KEYS
from casemart.plans import integrity, keys
from casemart.queries.shared_sql import (
    INCIDENTS_WITH_DATES,
    FACT_SELECT_LIST,
    HAS_VALID_COORDINATES,
    SQL_TYPES,
    entries,
    star_tables_sql,
    union_all_sql,
)
from casemart.sources.tables import read_incidents
from casemart.workspace import new_temp_path

KEY_UNIQUENESS_SQL = "SELECT *, distinct_keys = non_null AS is_unique FROM " + union_all_sql(
    f"""SELECT '{name}' AS table_name, '{key}' AS key_column, count(*) AS row_count,
        count({key}) AS non_null, count(DISTINCT {key}) AS distinct_keys
    FROM {star_tables_sql("incidents")[name]}"""
    for name, key in TABLE_KEYS.items()
    if name != DATE_TABLE
)


def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether case IDs are unique in the fact table and codes in their dimensions."""
    return integrity.check_primary_keys(read_incidents(spark, data_dir))


_FAILURE_PREDICATES = {
    "no_case_id": "case_id IS NULL",
    "repeated_case_id": "copies > 1",
    "no_day": "date IS NULL",
    "no_code": "(area_code::text || crime_code || premis_code || case_status_code) IS NULL",
    "bad_age": "victim_age NOT BETWEEN 0 AND 120",
    "no_location": f"NOT {HAS_VALID_COORDINATES}",
}

VALIDATE_INCIDENTS_SQL = f"""
WITH checked AS MATERIALIZED (
    SELECT *, count(case_id) OVER (PARTITION BY case_id) AS copies FROM {INCIDENTS_WITH_DATES}
)
FROM
""" + union_all_sql(
    f"""SELECT '{rule}' AS rule, count(*) FILTER ({predicate}) AS failed, count(*) - failed AS passed
    FROM checked"""
    for rule, predicate in {
        **_FAILURE_PREDICATES,
        "any": " OR ".join(_FAILURE_PREDICATES.values()),
    }.items()
)


def validate_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw rows, quarantine invalid ones and return pass and fail counts per rule."""
    validated = integrity.validate(
        read_incidents(spark, data_dir), new_temp_path(spark, "output")
    )
    return integrity.summarize_validation(validated)


_DIFFERING_COLUMNS = ", ".join(
    f"CASE WHEN count(DISTINCT [{c}]) > 1 THEN '{c}' END" for c in SQL_TYPES
)

REPEATED_CASES_SQL = f"""
SELECT case_id, count(*) AS n_rows, count(DISTINCT entry) AS n_versions,
    concat_ws(',', {_DIFFERING_COLUMNS}) AS differing
FROM incidents AS entry WHERE case_id IS NOT NULL GROUP BY case_id HAVING n_rows > 1
"""


def repeated_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate case IDs and the columns in which their rows differ."""
    return integrity.find_duplicate_cases(read_incidents(spark, data_dir))


_NATURAL_KEY_LIST = ", ".join(integrity.INCIDENT_NATURAL_KEY)

DUPLICATE_FILINGS_SQL = f"""
SELECT {_NATURAL_KEY_LIST}, case_id, min(case_id) OVER incident AS first_case_id, count(*) AS n_rows,
    count(*) OVER incident AS n_cases
FROM {INCIDENTS_WITH_DATES} WHERE {HAS_VALID_COORDINATES} AND COLUMNS(['date', 'crime_code', 'case_id']) IS NOT NULL
GROUP BY {_NATURAL_KEY_LIST}, case_id WINDOW incident AS (PARTITION BY {_NATURAL_KEY_LIST}) QUALIFY n_cases > 1
"""


def duplicate_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incidents filed under multiple case IDs and return each of those IDs."""
    return integrity.find_duplicate_filings(read_incidents(spark, data_dir))


DIMENSION_CONFLICTS_SQL = f"""
SELECT dimension, code, label,
    count(*) OVER (PARTITION BY dimension, code) AS labels_of_code,
    if(label IS NULL, 1, count(*) OVER (PARTITION BY dimension, label)) AS codes_of_label,
    count(*) AS n, min(date) AS first_day, max(date) AS last_day
FROM {entries(INCIDENTS_WITH_DATES)} WHERE code IS NOT NULL GROUP BY dimension, code, label
QUALIFY labels_of_code > 1 OR codes_of_label > 1
"""


def dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes with multiple labels (which cause join fan-out) and labels with multiple codes."""
    return integrity.find_dimension_conflicts(read_incidents(spark, data_dir))


STAR_INTEGRITY_SQL = "FROM " + union_all_sql(
    f"""SELECT '{d.name}' AS dimension, count(*) AS fact_rows,
        count(*) FILTER (matches IS NULL) AS unmatched_rows,
        count({d.label}) FILTER (matches IS NULL) AS lost_labels,
        count(*) FILTER (matches > 1) AS multiplied_rows,
        coalesce(sum(coalesce(matches, 1)), 0)::bigint AS joined_rows
    FROM incidents LEFT JOIN (
        SELECT {d.code}, count(DISTINCT [{d.label}]) AS matches FROM incidents GROUP BY ALL
    ) USING ({d.code})""" for d in DIMENSIONS
)


def star_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each dimension lookup to explain why report totals differ from the incident count."""
    return integrity.audit_dimension_lookups(read_incidents(spark, data_dir))


CONFORMED_DIMENSIONS_SQL = f"""
WITH pairs AS (
    SELECT dimension, code, label, count(*) AS n FROM {entries("incidents")}
    WHERE code IS NOT NULL GROUP BY ALL
), chosen AS (
    SELECT *, first(label) OVER (
        PARTITION BY dimension, code ORDER BY label IS NULL, n DESC, label
    ) AS best
    FROM pairs
)
SELECT dimension, code, best AS label, sum(n)::bigint AS n,
    sum(if(chosen.label IS DISTINCT FROM best, n, 0))::bigint AS n_relabelled
FROM chosen GROUP BY dimension, code, best
"""


def conformed_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build dimensions with one row per code, keeping each code's most frequent label."""
    return keys.build_conformed_dimensions(read_incidents(spark, data_dir))


LABEL_VARIANTS_SQL = rf"""
SELECT dimension, code, usual_label, label,
    CASE
        WHEN coalesce(own, '') = '' THEN 'missing'
        WHEN own = usual THEN 'spacing'
        WHEN upper(own) = upper(usual) THEN 'case'
        WHEN nfc_normalize(own) = nfc_normalize(usual) THEN 'unicode_form'
        WHEN starts_with(usual, own) THEN 'cut'
        ELSE 'other'
    END AS difference,
    count(*) AS n
FROM (
    SELECT *, trim(regexp_replace(label, '[\s\pZ]+', ' ', 'g')) AS own,
        trim(regexp_replace(usual_label, '[\s\pZ]+', ' ', 'g')) AS usual
    FROM {entries("incidents")}
    JOIN (SELECT dimension, code, label AS usual_label FROM ({CONFORMED_DIMENSIONS_SQL}))
        USING (dimension, code)
)
WHERE label IS DISTINCT FROM usual_label GROUP BY ALL
"""


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each code's non-canonical labels, separating those a cleaning rule can fix."""
    return integrity.find_label_variants(read_incidents(spark, data_dir))


FACT_ONE_PER_CASE_SQL = f"""
SELECT {FACT_SELECT_LIST}, count(*) OVER (PARTITION BY case_id) AS n_rows
FROM {INCIDENTS_WITH_DATES} WHERE case_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY case_id
    ORDER BY {" + ".join(f"({column} IS NULL)::int" for column in FACT_COLUMNS)}, {FACT_SELECT_LIST}
)
"""


def fact_one_per_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the fact table by case ID, keeping the row with the fewest nulls."""
    return keys.deduplicate_cases(read_incidents(spark, data_dir))


_SURROGATE_KEY_EXPRS = ", ".join(
    f"dense_rank() OVER (ORDER BY {d.code} NULLS FIRST, {d.label} NULLS FIRST) AS {d.surrogate_key}"
    for d in DIMENSIONS
)

FACT_SURROGATE_KEYS_SQL = (
    f"SELECT case_id, date_key, {_SURROGATE_KEY_EXPRS} FROM {INCIDENTS_WITH_DATES}"
)


def fact_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a star schema with surrogate keys and return its fact table."""
    output_dir = new_temp_path(spark, "output")
    return keys.write_surrogate_key_star(read_incidents(spark, data_dir), output_dir)[
        FACT_TABLE
    ]
