"""Change feed queries: incremental merges into stored tables, and change history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from casemart.model import (
    AREA,
    CODE_COLUMNS,
    CRIME,
    DIMENSIONS,
    INCIDENT_COLUMNS,
    PREMIS,
    STATUS,
)
from casemart.plans import history
from casemart.plans.feed import split_into_batches
from casemart.plans.incremental import DimensionStore, FactStore, MonthlyReport
from casemart.plans.refreshing import IncrementalStar
from casemart.plans.reports import union_reports
from casemart.plans.sql_reports import REPORT_SQL_BY_NAME
from casemart.queries.quality import CONFORMED_DIMENSIONS_SQL
from casemart.queries.shared_sql import (
    CURRENT_CASES,
    INCIDENTS_WITH_DATES,
    FACT_SELECT_LIST,
    NON_WITHDRAWN_RECORDS,
    code_counts_sql,
    with_date_columns_sql,
    entries,
    standard_reports_sql,
    names,
    union_all_sql,
)
from casemart.sources.sinks import write_parquet
from casemart.sources.tables import read_feed, read_incidents
from casemart.workspace import new_temp_path

NUM_BATCHES = 2
LABELS_AS_OF = date(2025, 3, 15)

FACT_UPSERT_SQL = f"""
SELECT {FACT_SELECT_LIST}, NULL::bigint AS record_id FROM {INCIDENTS_WITH_DATES} ANTI JOIN incident_feed USING (case_id)
UNION ALL SELECT {FACT_SELECT_LIST}, record_id FROM {with_date_columns_sql(CURRENT_CASES)}
"""


def fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table, upsert the feed in batches and return the stored table."""
    store = FactStore(spark, new_temp_path(spark, "output"))
    store.load(read_incidents(spark, data_dir))
    for batch in split_into_batches(read_feed(spark, data_dir), NUM_BATCHES):
        store.merge(batch)
    return store.read()


_MERGED_DIMENSIONS = ", ".join(f"""{d.table} AS (
        SELECT {d.code}, {d.label} FROM incidents UNION SELECT {d.code}, {d.label} FROM {NON_WITHDRAWN_RECORDS}
    )""" for d in DIMENSIONS)

STAR_REFRESH_SQL = f"""
WITH fact_cases AS MATERIALIZED ({FACT_UPSERT_SQL}), {_MERGED_DIMENSIONS}
FROM {standard_reports_sql("TOTAL", "TOTAL")}
"""


def star_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema and reports, apply the feed in batches and return the reports."""
    star = IncrementalStar(spark, new_temp_path(spark, "output"))
    star.load(read_incidents(spark, data_dir))
    for batch in split_into_batches(read_feed(spark, data_dir), NUM_BATCHES):
        star.refresh(batch)
    return union_reports(star.read(REPORT_SQL_BY_NAME))


DIMENSION_MERGE_SQL = f"""
WITH kept AS (SELECT DISTINCT dimension, code, label FROM {entries("incidents")}),
    added AS (SELECT dimension, code, label FROM {entries(NON_WITHDRAWN_RECORDS)} EXCEPT FROM kept)
SELECT *, 'kept' AS origin FROM kept
UNION ALL
SELECT *, if(
    EXISTS (FROM kept WHERE dimension = added.dimension AND code IS NOT DISTINCT FROM added.code),
    'new_label', 'new_code'
) FROM added
"""


def dimension_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load dimensions, insert the feed's new (code, label) pairs and return all with origins."""
    store = DimensionStore(spark, new_temp_path(spark, "output"))
    store.load(read_incidents(spark, data_dir))
    store.merge(read_feed(spark, data_dir))
    return store.read_all()


MONTHLY_REPORT_REFRESH_SQL = f"""
SELECT year, month, sum(was)::bigint AS n_before, sum(removed)::bigint AS n_removed,
    sum(added)::bigint AS n_added, n_before - n_removed + n_added AS n_after
FROM (
    SELECT year, month, 1 AS was,
        if(case_id IN (SELECT case_id FROM incident_feed), 1, 0) AS removed, 0 AS added
    FROM {INCIDENTS_WITH_DATES}
    UNION ALL SELECT year, month, 0, 0, 1 FROM {with_date_columns_sql(CURRENT_CASES)}
)
GROUP BY year, month
"""


def monthly_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly report, refresh it per batch and return each month's count changes."""
    report = MonthlyReport(
        read_incidents(spark, data_dir), new_temp_path(spark, "output")
    )
    report.load()
    for batch in split_into_batches(read_feed(spark, data_dir), NUM_BATCHES):
        report.refresh(batch)
    return report.read()


DIMENSION_HISTORY_SQL = f"""
WITH daily AS (
    SELECT dimension, code, changed_at::date AS valid_from,
        last(label ORDER BY changed_at, record_id) AS label
    FROM {entries(NON_WITHDRAWN_RECORDS)} WHERE code IS NOT NULL AND label IS NOT NULL GROUP BY ALL
), starts AS (
    FROM daily
    QUALIFY label IS DISTINCT FROM
        lag(label) OVER (PARTITION BY dimension, code ORDER BY valid_from)
)
SELECT dimension, code, (row_number() OVER in_time)::int AS version, label, valid_from,
    lead(valid_from) OVER in_time AS valid_to
FROM starts WINDOW in_time AS (PARTITION BY dimension, code ORDER BY valid_from)
"""


def dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each code's label, with validity dates."""
    return write_parquet(
        history.build_label_history(read_feed(spark, data_dir)),
        new_temp_path(spark, "output"),
    )


_AS_OF_LABEL_LOOKUPS = ", ".join(
    f"(SELECT label FROM labels WHERE dimension = '{d.name}' AND code = {d.code}::text) AS {d.name}"
    for d in (AREA, PREMIS, CRIME, STATUS)
)

REPORT_AS_OF_DAY_SQL = f"""
WITH valid AS (
    FROM ({DIMENSION_HISTORY_SQL})
    WHERE valid_from <= '{LABELS_AS_OF}' AND (valid_to IS NULL OR valid_to > '{LABELS_AS_OF}')
), labels AS MATERIALIZED (
    SELECT dimension, code, coalesce(valid.label, usual.label) AS label
    FROM ({CONFORMED_DIMENSIONS_SQL}) AS usual LEFT JOIN valid USING (dimension, code)
), labelled AS (SELECT {_AS_OF_LABEL_LOOKUPS} FROM incidents)
SELECT 'case_per_area_premis' AS report, area AS label_1, premis AS label_2, count(*) AS n
FROM labelled GROUP BY 2, 3
UNION ALL SELECT 'crime_cases_status', crime, status, count(*) FROM labelled GROUP BY 2, 3
"""


def report_as_of_day(
    spark: SparkSession, data_dir: str, as_of: date = LABELS_AS_OF
) -> DataFrame:
    """Build the area and status reports using the labels valid as of the given date."""
    labels = history.build_label_history(read_feed(spark, data_dir))
    return union_reports(
        history.build_reports_as_of(read_incidents(spark, data_dir), labels, as_of)
    )


CASE_STATUS_HISTORY_SQL = """
WITH records AS (
    SELECT DISTINCT case_id, changed_at, record_id, withdrawn IS TRUE AS withdrawn,
        if(withdrawn, NULL, case_status_code) AS case_status_code
    FROM incident_feed WHERE case_id IS NOT NULL
), marked AS (
    SELECT *, (withdrawn, case_status_code) IS DISTINCT FROM lag((withdrawn, case_status_code))
        OVER (PARTITION BY case_id ORDER BY changed_at, record_id) AS is_start
    FROM records
), periods AS (
    SELECT case_id, period, withdrawn, case_status_code, min(changed_at) AS valid_from,
        count(*) AS n_records
    FROM (
        SELECT *, sum(is_start::int)
            OVER (PARTITION BY case_id ORDER BY changed_at, record_id)::int AS period
        FROM marked
    )
    GROUP BY ALL
)
SELECT * EXCLUDE (n_records),
    lead(valid_from) OVER (PARTITION BY case_id ORDER BY period) AS valid_to, n_records
FROM periods
"""


def case_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status periods of each case in the feed."""
    return history.build_status_periods(read_feed(spark, data_dir))


STATUS_TRANSITIONS_SQL = f"""
SELECT withdrawn AS from_withdrawn, case_status_code AS from_status, to_withdrawn, to_status,
    count(*) AS n, avg(date_sub('second', valid_from, valid_to)) / 3600 AS mean_hours
FROM (
    SELECT *, lead(withdrawn) OVER in_time AS to_withdrawn,
        lead(case_status_code) OVER in_time AS to_status
    FROM ({CASE_STATUS_HISTORY_SQL}) WINDOW in_time AS (PARTITION BY case_id ORDER BY period)
)
WHERE valid_to IS NOT NULL GROUP BY ALL
"""


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count case status transitions, with the mean time spent in the previous status."""
    return history.status_transitions(read_feed(spark, data_dir))


STATUS_AS_OF_MONTH_END_SQL = """
WITH month_ends AS (SELECT list(DISTINCT last_day(received_at)) FROM incident_feed),
known AS (
    FROM (SELECT *, unnest((FROM month_ends)) AS as_of FROM incident_feed)
    WHERE case_id IS NOT NULL AND received_at::date <= as_of
    QUALIFY 1 = row_number()
        OVER (PARTITION BY as_of, case_id ORDER BY changed_at DESC, record_id DESC)
), state AS (
    SELECT as_of, case_status_code
    FROM (SELECT *, unnest((FROM month_ends)) AS as_of FROM incidents)
    ANTI JOIN known USING (as_of, case_id)
    UNION ALL SELECT as_of, case_status_code FROM known WHERE withdrawn IS NOT TRUE
)
SELECT *, count(*) AS n FROM state GROUP BY ALL
"""


def status_as_of_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases per status as known at the end of each month in which feed records arrived."""
    return history.status_at_month_ends(
        read_incidents(spark, data_dir), read_feed(spark, data_dir)
    )


CORRECTION_AUDIT_SQL = f"""
WITH pairs AS MATERIALIZED (
    SELECT was, now FROM incidents AS was JOIN {CURRENT_CASES} AS now ON was.case_id = now.case_id
)
FROM
""" + union_all_sql(
    f"""SELECT '{column}' AS column_name, count(*) FILTER (a IS NOT DISTINCT FROM b) AS same,
        count(b) FILTER (a IS NULL) AS filled, count(a) FILTER (b IS NULL) AS cleared,
        count(*) FILTER (a <> b) AS altered
    FROM (SELECT was.{column} AS a, now.{column} AS b FROM pairs)"""
    for column in INCIDENT_COLUMNS[1:]
)


def correction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the current versions of corrected cases with the extract, column by column."""
    return history.correction_audit(
        read_incidents(spark, data_dir), read_feed(spark, data_dir)
    )


CODE_DRIFT_SQL = f"""
WITH was AS (
    SELECT *, n / sum(n) OVER (PARTITION BY column_name) AS a FROM {code_counts_sql("incidents")}
), now AS (
    SELECT *, n / sum(n) OVER (PARTITION BY column_name) AS b FROM {code_counts_sql(NON_WITHDRAWN_RECORDS)}
), shares AS (
    SELECT column_name, value, a, b FROM (FROM was UNION ALL BY NAME FROM now)
), paired AS (SELECT column_name, value, max(a) AS a, max(b) AS b FROM shares GROUP BY ALL)
SELECT column_name,
    CASE WHEN count(a) > 0 AND count(b) > 0 THEN sum(abs(coalesce(a, 0) - coalesce(b, 0))) / 2 END
        AS distance,
    count(value) FILTER (a IS NULL) AS new_values, count(value) FILTER (b IS NULL) AS absent_values
FROM {names("column_name", CODE_COLUMNS)} LEFT JOIN paired USING (column_name)
GROUP BY column_name
"""


def code_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each code column's distribution drift between the extract and the feed."""
    return history.code_drift(
        read_incidents(spark, data_dir), read_feed(spark, data_dir)
    )
