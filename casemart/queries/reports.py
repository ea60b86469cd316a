"""The standard reports in DataFrame and SQL form, plus other star schema aggregations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from casemart.model import AREA, CRIME, DESCENT, PREMIS, STATUS, WEAPON
from casemart.operators.counting import count_by, top_k
from casemart.operators.ordering import with_row_number
from casemart.plans import reports
from casemart.plans.sql_reports import run_reports
from casemart.plans.star import Star, build_star, stage_star
from casemart.queries.shared_sql import INCIDENTS_WITH_DATES, labelled
from casemart.sources.tables import read_incidents
from casemart.workspace import stage

FLAT_REPORTS = (
    "case_per_area_premis",
    "top10_crimes",
    "cases_per_year",
    "crime_cases_status",
)


def _load_star(spark: SparkSession, data_dir: str) -> Star:
    return build_star(read_incidents(spark, data_dir))


CASE_PER_AREA_PREMIS_SQL = f"""
SELECT area, premis_description, count(*) AS n FROM {labelled(AREA, PREMIS)} GROUP BY ALL
ORDER BY area NULLS FIRST, n DESC, premis_description NULLS FIRST
"""


def case_per_area_premis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by area and premises type."""
    return reports.case_per_area_premis(_load_star(spark, data_dir))


def sql_case_per_area_premis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by area and premises type using SQL over session views."""
    return run_reports(_load_star(spark, data_dir), "case_per_area_premis")[0]


TOP_TEN_CRIMES_SQL = f"""
SELECT crime_description, count(*) AS n FROM {labelled(CRIME)} GROUP BY ALL
ORDER BY n DESC, crime_description NULLS FIRST LIMIT 10
"""


def top_ten_crimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent crime types."""
    return reports.top_crimes(_load_star(spark, data_dir))


def sql_top10_crimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent crime types using SQL over session views."""
    return run_reports(_load_star(spark, data_dir), "top10_crimes")[0]


CASES_PER_YEAR_SQL = f"""
SELECT year, month, count(*) AS n FROM {INCIDENTS_WITH_DATES} GROUP BY ALL
ORDER BY ALL NULLS FIRST
"""


def cases_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by year and month."""
    return reports.cases_per_year(_load_star(spark, data_dir))


def sql_cases_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by year and month using SQL over session views."""
    return run_reports(_load_star(spark, data_dir), "cases_per_year")[0]


CRIME_CASES_STATUS_SQL = f"""
SELECT crime_description, case_status_description, count(*) AS n
FROM {labelled(CRIME, STATUS)} GROUP BY ALL
ORDER BY ALL NULLS FIRST
"""


def crime_cases_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by crime type and case status."""
    return reports.crime_cases_status(_load_star(spark, data_dir))


def sql_crime_cases_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by crime type and case status using SQL over session views."""
    return run_reports(_load_star(spark, data_dir), "crime_cases_status")[0]


def _victim_totals_sql(descent_total_label: str, sex_total_label: str) -> str:
    return f"""
SELECT coalesce(victim_descent, '{descent_total_label}') AS victim_descent,
    coalesce(victim_sex, '{sex_total_label}') AS victim_sex,
    coalesce(victim_age::text, 'Total Age') AS victim_age, n
FROM (
    SELECT victim_descent, victim_sex, victim_age, count(*) AS n FROM {labelled(DESCENT)}
    GROUP BY ROLLUP (victim_descent, victim_sex, victim_age) HAVING n > 0
)
ORDER BY ALL
"""


VICTIM_SEX_AGE_SQL = _victim_totals_sql("TOTAL", "TOTAL")


def victim_sex_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count victims by descent, sex and age, with labelled subtotals."""
    return reports.victim_sex_age(_load_star(spark, data_dir))


SQL_VICTIM_SEX_AGE_SQL = _victim_totals_sql("Total Descent", "Total Sex")


def sql_victim_sex_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the victim report using SQL over session views, with a label per subtotal level."""
    return run_reports(_load_star(spark, data_dir), "victim_sex_age")[0]


SQL_REPORTS_SQL = f"""
SELECT 'case_per_area_premis' AS report, area AS label_1, premis_description AS label_2, n
FROM ({CASE_PER_AREA_PREMIS_SQL})
UNION ALL SELECT 'top10_crimes', crime_description, NULL, n FROM ({TOP_TEN_CRIMES_SQL})
UNION ALL SELECT 'cases_per_year', year::text, month::text, n FROM ({CASES_PER_YEAR_SQL})
UNION ALL SELECT 'crime_cases_status', * FROM ({CRIME_CASES_STATUS_SQL})
"""


def sql_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four reports without subtotals using SQL over session views and union the results."""
    results = run_reports(stage_star(read_incidents(spark, data_dir)), *FLAT_REPORTS)
    return reports.union_reports(dict(zip(FLAT_REPORTS, results)))


ROLLUP_COUNT_SQL = f"""
SELECT year, quarter, month, grouping(year, quarter, month)::int AS level, count(*) AS n
FROM (SELECT *, quarter(date)::int AS quarter FROM {INCIDENTS_WITH_DATES})
GROUP BY ROLLUP (year, quarter, month) HAVING n > 0
"""


def rollup_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up incident counts by year, quarter and month, with each row's grouping level."""
    return reports.calendar_rollup(_load_star(spark, data_dir))


VICTIM_CUBE_SQL = f"""
SELECT victim_descent, victim_sex, victim_age,
    grouping(victim_descent, victim_sex, victim_age)::int AS level, count(*) AS n
FROM {labelled(DESCENT)}
GROUP BY CUBE (victim_descent, victim_sex, victim_age) HAVING n > 0
"""


def victim_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count victims over a cube of descent, sex and age."""
    return reports.victim_cube(_load_star(spark, data_dir))


WEAPONS_PER_CRIME_SQL = f"""
SELECT *, n / sum(n) OVER (PARTITION BY crime_description) AS share
FROM (SELECT crime_description, weapon, count(*) AS n FROM {labelled(CRIME, WEAPON)} GROUP BY ALL)
"""


def weapons_per_crime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each weapon's incident count and share within each crime type."""
    return reports.weapons_per_crime(_load_star(spark, data_dir))


CASES_PER_AREA_STATUS_SQL = """
SELECT area_code, case_status_code, count(*) AS n FROM incidents GROUP BY ALL
"""


def cases_per_area_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by area code and status code. Nulls form their own group."""
    return count_by(read_incidents(spark, data_dir), "area_code", "case_status_code")


TOP_CRIME_PREMISES_SQL = """
SELECT crime_code, premis_code, count(*) AS n FROM incidents GROUP BY ALL
ORDER BY n DESC, crime_code NULLS FIRST, premis_code NULLS FIRST LIMIT 10
"""


def top_crime_premises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent pairs of crime code and premises code."""
    return top_k(
        count_by(read_incidents(spark, data_dir), "crime_code", "premis_code"), 10
    )


NUMBERED_AREA_REPORT_SQL = f"""
SELECT row_number() OVER (ORDER BY area NULLS FIRST, n DESC, premis_description NULLS FIRST)
    AS position, *
FROM ({CASE_PER_AREA_PREMIS_SQL})
"""


def numbered_area_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the area report with row numbers, for tools that don't preserve row order."""
    report = stage(case_per_area_premis(spark, data_dir))
    return with_row_number(
        report, ["area", desc("n"), "premis_description"], "position"
    )


STATUS_REPORT_FOR_DISPLAY_SQL = f"""
SELECT crime_description AS "Είδος_Εγκλήματος", case_status_description AS "Κατάσταση_Περιστατικού",
    n AS "Αριθμός_Περιστατικών"
FROM ({CRIME_CASES_STATUS_SQL})
"""


def status_report_for_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status report with Greek column headers."""
    return reports.with_display_headers(crime_cases_status(spark, data_dir))


AREA_STATUS_TOTALS_SQL = f"""
SELECT coalesce(area, 'TOTAL') AS area,
    coalesce(case_status_description, 'TOTAL') AS case_status_description, level, n
FROM (
    SELECT area, case_status_description, grouping(area, case_status_description)::int AS level,
        count(*) AS n
    FROM {labelled(AREA, STATUS)} GROUP BY ROLLUP (area, case_status_description) HAVING n > 0
)
"""


def area_status_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by area and status with subtotals, filling all null labels with 'TOTAL'."""
    return reports.area_status_totals(_load_star(spark, data_dir))


VICTIM_AGE_TOTALS_SQL = """
SELECT coalesce(victim_sex, 'Total Sex') AS victim_sex,
    coalesce(victim_age::text, 'Total Age') AS victim_age, level, n
FROM (
    SELECT victim_sex, victim_age, grouping(victim_sex, victim_age)::int AS level, count(*) AS n
    FROM incidents GROUP BY CUBE (victim_sex, victim_age) HAVING n > 0
)
"""


def victim_age_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count victims by sex and age, with separately labelled marginal totals for each."""
    return reports.victim_age_totals(_load_star(spark, data_dir))
