"""DuckDB SQL fragments shared by the query modules. Table subqueries are parenthesized."""

from collections.abc import Iterable

from casemart.model import (
    CODE_COLUMNS,
    DIMENSIONS,
    FACT_COLUMNS,
    INCIDENT_SCHEMA,
    Dimension,
)

SQL_TYPES = {field.name: field.dataType.simpleString() for field in INCIDENT_SCHEMA}
FACT_SELECT_LIST = ", ".join(FACT_COLUMNS)

INTEGER = r"[+-]?\d+"
DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
QUOTED_FIELD_PATTERN = r'"(?:[^"\\]|\\.)*"'

HAS_VALID_COORDINATES = """coalesce(
    abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0), false
)"""

ISO_DATE_EXPR = r"""CASE WHEN NOT regexp_matches(date_occured, '^[\s\v]*0000') THEN try_cast(coalesce(
    nullif(regexp_extract(date_occured, '^[\s\v]*(\d{4}-\d\d?-\d\d?)([ T]|[\s\v]*$)', 1), ''),
    nullif(regexp_extract(date_occured, '^[\s\v]*(\d{4}-\d\d?)[\s\v]*$', 1), '') || '-1',
    nullif(regexp_extract(date_occured, '^[\s\v]*(\d{4})[\s\v]*$', 1), '') || '-1-1'
) AS date) END"""

MONTH_FIRST_DATE_EXPR = r"""CASE WHEN date_occured[7:10] <> '0000' AND regexp_full_match(
    date_occured, '(?i)\d\d/\d\d/\d{4} (0[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AP]M'
) THEN try_strptime(date_occured[:10], '%m/%d/%Y')::date END"""


def union_all_sql(selects: Iterable[str]) -> str:
    return "(" + " UNION ALL ".join(f"({select})" for select in selects) + ")"


def names(column: str, values: Iterable[str]) -> str:
    return f"(SELECT unnest({list(values)}) AS {column})"


def with_date_columns_sql(table: str) -> str:
    """Return a subquery that adds date, date_key, year and month columns to a table."""
    return f"""(
        SELECT *, strftime(date, '%Y%m%d')::int AS date_key,
            year(date)::int AS year, month(date)::int AS month
        FROM (SELECT *, {ISO_DATE_EXPR} AS date FROM {table})
    )"""


def labelled(*dimensions: Dimension, table: str = "incidents") -> str:
    """Return a subquery that left-joins fact rows, with date columns, to the given dimensions."""
    joins = " ".join(
        f"LEFT JOIN (SELECT DISTINCT {d.code}, {d.label} FROM {table}) USING ({d.code})"
        for d in dimensions
    )
    return f"(FROM (SELECT {FACT_SELECT_LIST}, date, year, month FROM {with_date_columns_sql(table)}) {joins})"


def standard_reports_sql(descent_total_label: str, sex_total_label: str) -> str:
    """Return a subquery that unions the standard reports. Expects the star schema's table names."""
    return f"""(
        SELECT 'case_per_area_premis' AS report, area AS label_1, premis_description AS label_2,
            NULL::text AS label_3, count(*) AS n
        FROM fact_cases LEFT JOIN dim_area USING (area_code)
        LEFT JOIN dim_premis USING (premis_code) GROUP BY 2, 3
        UNION ALL (
            SELECT 'top10_crimes', crime_description, NULL, NULL, count(*)
            FROM fact_cases LEFT JOIN dim_crime USING (crime_code)
            GROUP BY 2 ORDER BY 5 DESC, 2 NULLS FIRST LIMIT 10
        )
        UNION ALL
        SELECT 'cases_per_year', (date_key // 10000)::text, (date_key // 100 % 100)::text, NULL,
            count(*)
        FROM fact_cases GROUP BY 2, 3
        UNION ALL
        SELECT 'crime_cases_status', crime_description, case_status_description, NULL, count(*)
        FROM fact_cases LEFT JOIN dim_crime USING (crime_code)
        LEFT JOIN dim_status USING (case_status_code) GROUP BY 2, 3
        UNION ALL
        SELECT 'victim_sex_age', coalesce(victim_descent, '{descent_total_label}'),
            coalesce(victim_sex, '{sex_total_label}'), coalesce(victim_age::text, 'Total Age'), count(*)
        FROM fact_cases LEFT JOIN dim_descent USING (victim_descent_code)
        GROUP BY ROLLUP (victim_descent, victim_sex, victim_age) HAVING count(*) > 0
    )"""


def entries(table: str) -> str:
    """Return a subquery that unpivots each row into one per dimension, with its code and label."""
    return union_all_sql(
        f"SELECT '{d.name}' AS dimension, {d.code}::text AS code, {d.label} AS label, *"
        f" FROM {table}"
        for d in DIMENSIONS
    )


def code_counts_sql(table: str) -> str:
    """Return a subquery that counts rows by code column and value, including nulls."""
    return union_all_sql(
        f"SELECT '{code}' AS column_name, {code}::text AS value, count(*) AS n"
        f" FROM {table} GROUP BY {code}"
        for code in CODE_COLUMNS
    )


def star_tables_sql(table: str) -> dict[str, str]:
    """Return subqueries for the eight star schema tables by name. dim_date has only its key."""
    return {
        "dim_date": f"(SELECT DISTINCT date_key FROM {with_date_columns_sql(table)})",
        **{
            d.table: f"(SELECT DISTINCT {d.code}, {d.label} FROM {table})"
            for d in DIMENSIONS
        },
        "fact_cases": f"(SELECT {FACT_SELECT_LIST} FROM {with_date_columns_sql(table)})",
    }


def cast_column_sql(column: str) -> str:
    """Return an expression that casts a string column to its schema type, or null if invalid."""
    dtype = SQL_TYPES[column]
    if dtype == "string":
        return column
    pattern = DECIMAL_PATTERN if dtype == "double" else INTEGER
    return f"CASE WHEN regexp_full_match({column}, '{pattern}') THEN try_cast({column} AS {dtype}) END"


def split_line_sql(line: str) -> str:
    """Return an expression that splits a line into unquoted fields. Empty fields become null."""
    return rf"""[
        nullif(if(f[1] = '"', regexp_replace(f[2:-2], '\\(["\\])', '\1', 'g'), f), '')
        FOR f IN regexp_extract_all({line} || ';', '({QUOTED_FIELD_PATTERN}|[^;]*);', 1)
    ]"""


INCIDENTS_WITH_DATES = with_date_columns_sql("incidents")

RAW_EXPORT_FIELDS = f"""(
    SELECT * EXCLUDE (fields), len(fields) AS n_fields,
        {", ".join(f"fields[{position}] AS {name}" for position, name in enumerate(SQL_TYPES, 1))}
    FROM (
        SELECT *, {split_line_sql("line_text")} AS fields
        FROM incident_lines
        WHERE trim(line_text, ' ') <> '' AND NOT starts_with(line_text, 'CaseID;')
    )
)"""

PARSED_EXPORT = f"(SELECT {', '.join(f'{cast_column_sql(name)} AS {name}' for name in SQL_TYPES)} FROM {RAW_EXPORT_FIELDS})"

NON_WITHDRAWN_RECORDS = (
    "(SELECT DISTINCT * FROM incident_feed WHERE withdrawn IS NOT TRUE)"
)

LATEST_CASE_VERSIONS = """(
    FROM incident_feed WHERE case_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY changed_at DESC, record_id DESC) = 1
)"""

CURRENT_CASES = f"(FROM {LATEST_CASE_VERSIONS} WHERE withdrawn IS NOT TRUE)"
