"""Queries that replay a stored table through a streaming job and return the final output."""

from pyspark.sql import DataFrame, SparkSession

from casemart.model import CRIME
from casemart.plans.profiling import count_star_rows_and_keys
from casemart.queries.publishing import STAR_SIZES_SQL
from casemart.queries.reports import TOP_TEN_CRIMES_SQL
from casemart.queries.shared_sql import (
    CURRENT_CASES,
    INCIDENTS_WITH_DATES,
    PARSED_EXPORT,
    LATEST_CASE_VERSIONS,
    NON_WITHDRAWN_RECORDS,
    with_date_columns_sql,
    entries,
)
from casemart.sources.tables import read_incidents
from casemart.streaming.feed import (
    CaseState,
    CodeValidationJob,
    FeedArchive,
    MonthlyCounts,
)
from casemart.streaming.incidents import AreaWindows, StarLoad, TopCrimes
from casemart.streaming.inputs import replay_export, replay_table
from casemart.workspace import new_temp_path

NUM_BATCHES = 3

STREAM_STAR_LOAD_SQL = (
    f"WITH incidents AS MATERIALIZED {PARSED_EXPORT} {STAR_SIZES_SQL}"
)


def stream_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream export files into the star schema and return each table's row and key counts."""
    job = StarLoad(spark, new_temp_path(spark, "output"))
    job.catch_up(replay_export(spark, data_dir, NUM_BATCHES))
    return count_star_rows_and_keys(job.read().tables)


STREAM_TOP_TEN_CRIMES_SQL = f"""
SELECT row_number() OVER (ORDER BY n DESC, crime_description NULLS FIRST)::int AS rank, *
FROM ({TOP_TEN_CRIMES_SQL})
"""


def stream_top_ten_crimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent offences in the incident stream."""
    job = TopCrimes(spark, new_temp_path(spark, "output"))
    job.catch_up(replay_table(spark, data_dir, "incidents", NUM_BATCHES, CRIME.columns))
    return job.read()


STREAM_AREA_WINDOWS_SQL = f"""
SELECT date - days_in::int AS window_start, area_code, count(*) AS n,
    count(weapon_code) AS n_with_weapon
FROM (SELECT *, unnest(range(7)) AS days_in FROM {INCIDENTS_WITH_DATES}) WHERE date IS NOT NULL GROUP BY ALL
"""


def stream_area_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seven-day sliding window counts per area, including late-arriving records."""
    job = AreaWindows(spark, new_temp_path(spark, "output"))
    columns = ("date_occured", "area_code", "weapon_code")
    job.catch_up(replay_table(spark, data_dir, "incidents", NUM_BATCHES, columns))
    return job.read()


STREAM_FEED_ARCHIVE_SQL = """
SELECT DISTINCT record_id, case_id, changed_at, received_at,
    floor((epoch_us(received_at) - epoch_us(changed_at)) / 1e6)::bigint AS lag_seconds,
    lag_seconds > 86400 AS is_late
FROM incident_feed
"""


def stream_feed_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the deduplicated feed and return each record with its lag and late-arrival flag."""
    job = FeedArchive(spark, new_temp_path(spark, "output"))
    job.catch_up(replay_table(spark, data_dir, "incident_feed", NUM_BATCHES))
    return job.read().select(
        "record_id", "case_id", "changed_at", "received_at", "lag_seconds", "is_late"
    )


STREAM_CASE_STATE_SQL = f"""
SELECT case_id, record_id, withdrawn IS TRUE AS withdrawn, area_code, crime_code, case_status_code,
    first_changed, changed_at AS last_changed
FROM {LATEST_CASE_VERSIONS}
JOIN (SELECT case_id, min(changed_at) AS first_changed FROM incident_feed GROUP BY ALL)
    USING (case_id)
"""


def stream_case_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each case's current state, handling late, duplicate and out-of-order versions."""
    job = CaseState(spark, new_temp_path(spark, "output"))
    job.catch_up(replay_table(spark, data_dir, "incident_feed", NUM_BATCHES))
    return job.read()


STREAM_MONTHLY_COUNTS_SQL = f"""
SELECT year, month, case_status_code, count(*) AS n FROM {with_date_columns_sql(CURRENT_CASES)} GROUP BY ALL
"""


def stream_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current cases per month and status, retracting counts on correction or withdrawal."""
    job = MonthlyCounts(spark, new_temp_path(spark, "output"))
    job.catch_up(replay_table(spark, data_dir, "incident_feed", NUM_BATCHES))
    return job.read()


STREAM_CODE_CHECK_SQL = f"""
WITH published AS (
    SELECT dimension, code, list(DISTINCT [label]) AS labels
    FROM {entries("incidents")} GROUP BY ALL
)
SELECT record_id, dimension, case_id, code, label,
    if(labels IS NULL, 'unknown_code', 'unknown_label') AS finding
FROM {entries(NON_WITHDRAWN_RECORDS)} LEFT JOIN published USING (dimension, code)
WHERE code IS NOT NULL AND (labels IS NULL OR NOT list_contains(labels, [label]))
"""


def stream_code_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a finding for each streamed code or label missing from the extract's dimensions."""
    job = CodeValidationJob(
        read_incidents(spark, data_dir), new_temp_path(spark, "output")
    )
    job.catch_up(replay_table(spark, data_dir, "incident_feed", NUM_BATCHES))
    return job.read()
