"""Trend and pattern queries over the extract."""

from pyspark.sql import DataFrame, SparkSession

from casemart.plans import patterns, trends
from casemart.plans.patterns import PATTERN_COLUMNS
from casemart.queries.shared_sql import INCIDENTS_WITH_DATES
from casemart.sources.tables import read_incidents

_AREA_DAYS = (
    f"(FROM {INCIDENTS_WITH_DATES} WHERE area_code IS NOT NULL AND date IS NOT NULL)"
)

TOP_CRIMES_PER_AREA_SQL = f"""
WITH ranked AS (
    SELECT area_code, year,
        row_number() OVER (PARTITION BY area_code, year ORDER BY n DESC, crime_code)::int AS rank,
        crime_code, n, n / sum(n) OVER (PARTITION BY area_code, year) AS share
    FROM (
        SELECT area_code, year, crime_code, count(*) AS n
        FROM {_AREA_DAYS} WHERE crime_code IS NOT NULL GROUP BY ALL
    )
)
FROM ranked LEFT JOIN (
    SELECT area_code, year + 1 AS year, crime_code, rank AS previous_rank FROM ranked
) USING (area_code, year, crime_code)
WHERE rank <= 10
"""


def top_crimes_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten offences per area and year, with their prior-year rank."""
    return trends.top_crimes_per_area(read_incidents(spark, data_dir))


_WEEKDAY_COUNTS = ", ".join(
    f"count(*) FILTER (lower(dayname(date)) = '{day}') AS {day}"
    for day in trends.WEEKDAYS
)

WEEKDAY_CROSSTAB_SQL = f"""
SELECT crime_code, {_WEEKDAY_COUNTS}, count(*) - count(date) AS undated, count(*) AS n
FROM {INCIDENTS_WITH_DATES} GROUP BY crime_code
"""


def weekday_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate offences by day of the week."""
    return trends.weekday_crosstab(read_incidents(spark, data_dir))


MONTHLY_TREND_SQL = f"""
WITH counts AS (
    SELECT area_code, date_trunc('month', date) AS start, count(*) AS n
    FROM {_AREA_DAYS} GROUP BY ALL
), span AS (SELECT generate_series(min(start), max(start), INTERVAL 1 MONTH) FROM counts),
series AS (
    SELECT area_code, year(start)::int AS year, month(start)::int AS month, coalesce(n, 0) AS n
    FROM (SELECT area_code, unnest((FROM span)) AS start FROM counts GROUP BY area_code)
    LEFT JOIN counts USING (area_code, start)
)
SELECT area_code, year, month, n,
    sum(n) OVER (PARTITION BY area_code, year ORDER BY month)::bigint AS year_to_date,
    n_year_before, (n - n_year_before) / nullif(n_year_before, 0) AS change
FROM series LEFT JOIN (
    SELECT area_code, year + 1 AS year, month, n AS n_year_before FROM series
) USING (area_code, year, month)
"""


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero-filled monthly counts per area, with YTD totals and year-over-year change."""
    return trends.monthly_trend(read_incidents(spark, data_dir))


DAILY_SPIKES_SQL = f"""
WITH counts AS (SELECT area_code, date, count(*) AS n FROM {_AREA_DAYS} GROUP BY ALL)
SELECT *, coalesce(n >= 5 AND 28 * n > 3 * n_prior, false) AS is_spike
FROM (
    SELECT *, CASE WHEN date - 28 >= (SELECT min(date) FROM counts) THEN (
        SELECT coalesce(sum(n), 0)::bigint FROM counts
        WHERE area_code = today.area_code AND date BETWEEN today.date - 28 AND today.date - 1
    ) END AS n_prior
    FROM counts AS today
)
"""


def daily_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each area's daily count with its previous four weeks and flag spikes."""
    return trends.detect_daily_spikes(read_incidents(spark, data_dir))


REPORTING_GAPS_SQL = f"""
WITH counts AS (SELECT area_code, date, count(*) AS n FROM {_AREA_DAYS} GROUP BY ALL),
busy AS (
    FROM (SELECT date, count(*) OVER (PARTITION BY last_day(date)) AS in_month FROM counts)
    QUALIFY 10 * in_month > max(in_month) OVER ()
),
runs AS (
    SELECT date, count(*) FILTER (empty_days > 31) OVER (ORDER BY date) AS run
    FROM (SELECT date, date - lag(date) OVER (ORDER BY date) - 1 AS empty_days FROM counts)
),
active AS (FROM runs WHERE run IN (SELECT run FROM runs SEMI JOIN busy USING (date))),
span AS (SELECT generate_series(min(date), max(date), INTERVAL 1 DAY)::date[] FROM active),
series AS (
    SELECT *, avg(coalesce(n, 0)) OVER (PARTITION BY area_code) AS mean,
        count(n) OVER (PARTITION BY area_code ORDER BY date) AS stretch
    FROM (SELECT area_code, unnest((FROM span)) AS date FROM counts GROUP BY area_code)
    LEFT JOIN counts USING (area_code, date)
)
SELECT area_code, min(date) AS first_day, max(date) AS last_day, count(*)::int AS days,
    days * mean AS expected
FROM series WHERE n IS NULL GROUP BY area_code, stretch, mean HAVING expected >= 20
"""


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each area's reporting that are too long to be explained by chance."""
    return trends.find_reporting_gaps(read_incidents(spark, data_dir))


VICTIM_AGE_SUMMARY_SQL = """
SELECT crime_code, victim_sex, n, n_known, list_avg(ages) AS mean_age,
    ages[(n_known + 3) // 4] AS q1_age, ages[(n_known + 1) // 2] AS median_age,
    ages[(3 * n_known + 3) // 4] AS q3_age
FROM (
    SELECT crime_code, victim_sex, count(*) AS n, count(age) AS n_known,
        list(age ORDER BY age NULLS LAST) AS ages
    FROM (SELECT *, if(victim_age BETWEEN 1 AND 120, victim_age, NULL) AS age FROM incidents)
    GROUP BY ALL
)
"""


def victim_age_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean victim age and exact quartiles by offence and sex, excluding placeholders."""
    return patterns.summarize_victim_ages(read_incidents(spark, data_dir))


AREA_CRIME_LIFT_SQL = """
WITH counts AS (
    SELECT area_code, crime_code, count(*) AS n FROM incidents
    WHERE area_code IS NOT NULL AND crime_code IS NOT NULL GROUP BY ALL
), areas AS (
    SELECT area_code, sum(n) AS of_area,
        unnest((SELECT list(DISTINCT crime_code) FROM counts)) AS crime_code
    FROM counts GROUP BY area_code
), pairs AS (
    SELECT area_code, crime_code, coalesce(n, 0) AS n,
        of_area * of_crime / (SELECT sum(n) FROM counts) AS expected
    FROM areas
    JOIN (SELECT crime_code, sum(n) AS of_crime FROM counts GROUP BY ALL) USING (crime_code)
    LEFT JOIN counts USING (area_code, crime_code)
)
SELECT *, n / expected AS lift FROM pairs
"""


def area_crime_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each offence's lift per area, relative to its citywide frequency."""
    return patterns.area_crime_lift(read_incidents(spark, data_dir))


_PATTERN = ", ".join(PATTERN_COLUMNS)
_PATTERN_SIZE = " + ".join(f"({column} IS NOT NULL)::int" for column in PATTERN_COLUMNS)
_EXPECTED_SUPPORT = " * ".join(
    f"coalesce((SELECT support FROM found WHERE size = 1 AND {column} = pattern.{column}), 1)"
    for column in PATTERN_COLUMNS
)

FREQUENT_PATTERNS_SQL = f"""
WITH found AS MATERIALIZED (
    SELECT {_PATTERN}, {_PATTERN_SIZE} AS size, count(*) AS n,
        n / (SELECT count(*) FROM incidents) AS support
    FROM incidents GROUP BY CUBE ({_PATTERN})
    HAVING size + bit_count(grouping({_PATTERN})) = 5
        AND 500 * n >= (SELECT count(*) FROM incidents)
)
SELECT *, support / ({_EXPECTED_SUPPORT}) AS lift FROM found AS pattern WHERE size > 1
"""


def frequent_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets across area, offence, premises, weapon and status."""
    return patterns.find_frequent_patterns(read_incidents(spark, data_dir))
