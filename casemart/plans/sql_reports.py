"""The standard reports as Spark SQL queries over views named after the star schema tables.

Like the DataFrame versions, they pre-aggregate the fact table by key before joining the dimensions.
"""

from pyspark.sql import DataFrame, SparkSession

from casemart.plans.publishing import register_star_views
from casemart.plans.star import Star
from casemart.session import run_concurrently
from casemart.sources.views import register_session_views

CASE_PER_AREA_PREMIS = """
WITH counts AS (SELECT area_code, premis_code, count(*) AS n FROM fact_cases GROUP BY ALL)
SELECT area, premis_description, sum(n) AS n
FROM counts
LEFT JOIN dim_area USING (area_code)
LEFT JOIN dim_premis USING (premis_code)
GROUP BY ALL
ORDER BY area, n DESC, premis_description
"""

TOP10_CRIMES = """
WITH counts AS (SELECT crime_code, count(*) AS n FROM fact_cases GROUP BY ALL)
SELECT crime_description, sum(n) AS n
FROM counts
LEFT JOIN dim_crime USING (crime_code)
GROUP BY ALL
ORDER BY n DESC, crime_description
LIMIT 10
"""

# date_key is encoded as yyyyMMdd, so no join to the date dimension is needed.
CASES_PER_YEAR = """
WITH counts AS (SELECT date_key, count(*) AS n FROM fact_cases GROUP BY ALL)
SELECT int(date_key div 10000) AS year, int(date_key div 100 % 100) AS month, sum(n) AS n
FROM counts
GROUP BY ALL
ORDER BY year, month
"""

CRIME_CASES_STATUS = """
WITH counts AS (SELECT crime_code, case_status_code, count(*) AS n FROM fact_cases GROUP BY ALL)
SELECT crime_description, case_status_description, sum(n) AS n
FROM counts
LEFT JOIN dim_crime USING (crime_code)
LEFT JOIN dim_status USING (case_status_code)
GROUP BY ALL
ORDER BY crime_description, case_status_description
"""

# Unlike the DataFrame version, this query uses a distinct total label for each rollup column.
VICTIM_SEX_AGE = """
WITH counts AS (
    SELECT victim_descent_code, victim_sex, victim_age, count(*) AS n FROM fact_cases GROUP BY ALL
), totals AS (
    SELECT victim_descent, victim_sex, victim_age, sum(n) AS n
    FROM counts
    LEFT JOIN dim_descent USING (victim_descent_code)
    GROUP BY ROLLUP (victim_descent, victim_sex, victim_age)
)
SELECT
    coalesce(victim_descent, 'Total Descent') AS victim_descent,
    coalesce(victim_sex, 'Total Sex') AS victim_sex,
    coalesce(CAST(victim_age AS string), 'Total Age') AS victim_age,
    n
FROM totals
ORDER BY ALL
"""

REPORT_SQL_BY_NAME = {
    "case_per_area_premis": CASE_PER_AREA_PREMIS,
    "top10_crimes": TOP10_CRIMES,
    "cases_per_year": CASES_PER_YEAR,
    "crime_cases_status": CRIME_CASES_STATUS,
    "victim_sex_age": VICTIM_SEX_AGE,
}


def run_reports(star: Star, *names: str) -> list[DataFrame]:
    """Create or replace session views for the star schema tables and run the named reports."""
    register_session_views(star.tables)
    return [star.fact.sparkSession.sql(REPORT_SQL_BY_NAME[name]) for name in names]


def run_published_reports(
    spark: SparkSession, output_path: str
) -> dict[str, DataFrame]:
    """Run all five reports on the CSV or Parquet star schema published under ``output_path``."""
    register_star_views(spark, output_path)
    return dict(
        zip(
            REPORT_SQL_BY_NAME,
            run_concurrently(spark, spark.sql, REPORT_SQL_BY_NAME.values()),
        )
    )
