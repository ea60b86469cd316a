"""Queries for the star schema's tables, date keys and fact-to-dimension joins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from casemart.functions import dates
from casemart.model import (
    AREA,
    CRIME,
    DESCENT,
    DIMENSIONS,
    LABEL_COLUMNS,
    PREMIS,
    STATUS,
    WEAPON,
)
from casemart.operators.counting import count_by, sum_by
from casemart.operators.joins import lookup
from casemart.plans.star import build_star, fact_rows, precompute_star, with_date
from casemart.queries.shared_sql import (
    INCIDENTS_WITH_DATES,
    FACT_SELECT_LIST,
    MONTH_FIRST_DATE_EXPR,
    with_date_columns_sql,
    labelled,
)
from casemart.sources.tables import read_incidents
from casemart.workspace import stage

WIDE_COLUMNS = (
    *("case_id", "date", "year", "quarter", "day_of_week"),
    *LABEL_COLUMNS,
    *("victim_age", "victim_sex", "latitude", "longitude"),
)


def _load_dimension(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return build_star(read_incidents(spark, data_dir)).sorted_dimension(name)


def _distinct_pairs_sql(columns: str) -> str:
    return f"SELECT DISTINCT {columns} FROM incidents\nORDER BY ALL NULLS FIRST"


DIM_DATE_SQL = f"""
SELECT DISTINCT date, date_key, year, month, day(date)::int AS day, dayname(date) AS day_of_week,
    monthname(date) AS month_name, quarter(date)::int AS quarter
FROM {INCIDENTS_WITH_DATES}
ORDER BY date_key NULLS FIRST
"""


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension, with one row per distinct incident date."""
    return _load_dimension(spark, data_dir, "dim_date")


DIM_AREA_SQL = _distinct_pairs_sql("area_code, area")


def dim_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct pairs of area code and name."""
    return _load_dimension(spark, data_dir, AREA.table)


DIM_CRIME_SQL = _distinct_pairs_sql("crime_code, crime_description")


def dim_crime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct pairs of crime code and description."""
    return _load_dimension(spark, data_dir, CRIME.table)


DIM_PREMIS_SQL = _distinct_pairs_sql("premis_code, premis_description")


def dim_premis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct pairs of premises code and description."""
    return _load_dimension(spark, data_dir, PREMIS.table)


DIM_STATUS_SQL = _distinct_pairs_sql("case_status_code, case_status_description")


def dim_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct pairs of case status code and description."""
    return _load_dimension(spark, data_dir, STATUS.table)


DIM_WEAPON_SQL = _distinct_pairs_sql("weapon_code, weapon")


def dim_weapon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct pairs of weapon code and name."""
    return _load_dimension(spark, data_dir, WEAPON.table)


DIM_DESCENT_SQL = _distinct_pairs_sql("victim_descent_code, victim_descent")


def dim_descent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct pairs of victim descent code and name."""
    return _load_dimension(spark, data_dir, DESCENT.table)


FACT_CASES_SQL = f"SELECT {FACT_SELECT_LIST} FROM {INCIDENTS_WITH_DATES}"


def fact_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one fact row per raw row, with the date key and dimension codes as foreign keys."""
    return fact_rows(read_incidents(spark, data_dir))


LOOKUP_JOIN_SQL = f"SELECT {FACT_SELECT_LIST}, crime_description FROM {labelled(CRIME)}"


def lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the fact table to the crime dimension to add crime descriptions."""
    star = build_star(read_incidents(spark, data_dir))
    return lookup(star.fact, stage(star.dimensions[CRIME.table]), [CRIME.code])


STAR_JOIN_SQL = f"""
SELECT {", ".join(WIDE_COLUMNS)}
FROM (
    SELECT *, quarter(date)::int AS quarter, dayname(date) AS day_of_week
    FROM {labelled(*DIMENSIONS)}
)
"""


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the fact table to all seven dimensions to produce one denormalized table."""
    return (
        precompute_star(read_incidents(spark, data_dir))
        .labelled_rows()
        .select(*WIDE_COLUMNS)
    )


PARSE_DATE_SQL = f"""
SELECT date_occured, n, date AS iso_date, date_key, {MONTH_FIRST_DATE_EXPR} AS pattern_date
FROM {with_date_columns_sql("(SELECT date_occured, count(*) AS n FROM incidents GROUP BY ALL)")}
"""


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per raw date string and parse each in both ISO and month-first formats."""
    raw_date = col("date_occured")
    return (
        count_by(read_incidents(spark, data_dir), raw_date)
        .withColumn("iso_date", dates.parse_date(raw_date))
        .withColumn("date_key", dates.date_key(col("iso_date")))
        .withColumn("pattern_date", dates.parse_month_first(raw_date))
    )


DATE_KEY_SQL = (
    f"SELECT date_key, count(*) AS n FROM {INCIDENTS_WITH_DATES} GROUP BY ALL"
)


def date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by date key."""
    return count_by(fact_rows(read_incidents(spark, data_dir)), "date_key")


DATE_PARTS_SQL = f"""
SELECT year, month, day(date)::int AS day, quarter(date)::int AS quarter, count(*) AS n
FROM {INCIDENTS_WITH_DATES} GROUP BY ALL
"""


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by year, month, day of month and quarter."""
    part_columns = dates.date_parts(col("date"))
    return count_by(
        with_date(read_incidents(spark, data_dir)).withColumns(part_columns),
        *part_columns,
    )


DATE_NAMES_SQL = f"""
SELECT dayname(date) AS day_of_week, monthname(date) AS month_name, count(*) AS n
FROM {INCIDENTS_WITH_DATES} GROUP BY ALL
"""


def date_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by weekday name and month name across all years."""
    name_columns = dates.date_names(col("date"))
    daily_counts = count_by(with_date(read_incidents(spark, data_dir)), "date")
    return sum_by(daily_counts.withColumns(name_columns), *name_columns)
