"""Jobs that write output directories and register views. Each queries its published output."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from casemart.functions.dates import date_from_key
from casemart.model import (
    DIMENSIONS,
    FACT_COLUMNS,
    INCIDENT_SCHEMA,
    REPORT_HEADERS,
    STAR_TABLES,
    TABLE_KEYS,
)
from casemart.operators.reshaping import create_literal_df, union_all, reindex_summary
from casemart.operators.skew import distinct_keys
from casemart.plans import publishing
from casemart.plans.compaction import YearPartitionedFact
from casemart.plans.profiling import count_star_rows_and_keys, profile_table
from casemart.plans.reports import REPORT_GRAINS, union_reports
from casemart.plans.sql_reports import run_published_reports
from casemart.plans.star import DATE_COLUMNS, build_star, precompute_star
from casemart.queries import reports
from casemart.queries.shared_sql import (
    INCIDENTS_WITH_DATES,
    PARSED_EXPORT,
    SQL_TYPES,
    standard_reports_sql,
    star_tables_sql,
    union_all_sql,
)
from casemart.queries.star import DIM_DATE_SQL
from casemart.sources.exports import RESTORED, parse_lines, restore_export
from casemart.sources.sinks import read_csv, write_csv
from casemart.sources.tables import read_incidents, read_line_archive, table_path
from casemart.sources.views import register_global_views, register_session_views
from casemart.workspace import new_temp_path, stage

_STAR_SQL = {**star_tables_sql("incidents"), "dim_date": f"({DIM_DATE_SQL})"}

# Maps each report name to its SQL query and output columns.
_REPORTS = {
    "case_per_area_premis": (
        reports.CASE_PER_AREA_PREMIS_SQL,
        ["area", "premis_description", "n"],
    ),
    "top10_crimes": (reports.TOP_TEN_CRIMES_SQL, ["crime_description", "n"]),
    "cases_per_year": (reports.CASES_PER_YEAR_SQL, ["year", "month", "n"]),
    "crime_cases_status": (
        reports.CRIME_CASES_STATUS_SQL,
        ["crime_description", "case_status_description", "n"],
    ),
    "victim_sex_age": (
        reports.VICTIM_SEX_AGE_SQL,
        ["victim_descent", "victim_sex", "victim_age", "n"],
    ),
}


def _csv_round_trip_sql(column: str) -> str:
    return (
        rf"nullif(regexp_replace({column}::text, '^[\x00- ]+|[\x00- ]+$', '', 'g'), '')"
    )


PUBLISH_TABLES_SQL = "FROM " + union_all_sql(
    [
        f"""SELECT '{name}' AS table_name, 'Schema/{name}' AS folder, count(*) AS row_count,
            NULL::bigint AS n_total FROM {table}"""
        for name, table in _STAR_SQL.items()
    ]
    + [
        f"SELECT '{name}', 'Reports/{name}', count(*), coalesce(sum(n), 0)::bigint FROM ({query})"
        for name, (query, _) in _REPORTS.items()
    ]
)


def publish_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the typed extract's star schema and reports as CSV files and views.

    Returns one summary row per output.
    """
    return publishing.publish_star(
        read_incidents(spark, data_dir), new_temp_path(spark, "output")
    )


STAR_ETL_SQL = f"WITH incidents AS MATERIALIZED {PARSED_EXPORT} {PUBLISH_TABLES_SQL}"


def star_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full ETL from export files to 13 directories and views; return one row per output."""
    export = restore_export(
        read_line_archive(spark, data_dir), new_temp_path(spark, "export")
    )
    return publishing.run_star_etl(
        spark, export, new_temp_path(spark, "output"), RESTORED
    )


def _report_lines_sql(name: str, query: str, columns: list[str]) -> str:
    padding = ["NULL"] * (4 - len(columns))
    header = [f"'{REPORT_HEADERS[column]}'" for column in columns] + padding
    fields = [_csv_round_trip_sql(column) for column in columns] + padding
    return f"""SELECT '{name}', 0::bigint, {", ".join(header)}
        UNION ALL SELECT '{name}', row_number() OVER (), {", ".join(fields)} FROM ({query})"""


PUBLISH_REPORTS_SQL = f"""
FROM {union_all_sql(_report_lines_sql(name, *report) for name, report in _REPORTS.items())}
    AS lines(report, line_no, field_1, field_2, field_3, field_4)
"""


def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five reports as sorted files with Greek headers and return their lines."""
    star = precompute_star(read_incidents(spark, data_dir), REPORT_GRAINS)
    output_dir = new_temp_path(spark, "output")
    return publishing.read_report_lines(
        spark, output_dir, publishing.publish_reports(star, output_dir)
    )


_COLUMNS = {
    "dim_date": DATE_COLUMNS,
    **{dimension.table: dimension.columns for dimension in DIMENSIONS},
    "fact_cases": FACT_COLUMNS,
}
_TYPES = {**SQL_TYPES, "date": "date", "day_of_week": "string", "month_name": "string"}

STAR_SCHEMA_PARQUET_SQL = (
    "WITH "
    + ", ".join(f"{name} AS MATERIALIZED {table}" for name, table in _STAR_SQL.items())
    + " FROM "
    + union_all_sql(
        f"""SELECT '{name}' AS table_name, '{column}' AS column_name, {position} AS position,
            '{_TYPES.get(column, "int")}' AS data_type, count(*) AS row_count,
            count({column}) AS non_null FROM {name}"""
        for name, columns in _COLUMNS.items()
        for position, column in enumerate(columns, 1)
    )
)


def star_schema_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema as typed Parquet tables and return one profile row per column."""
    extract_path = table_path(data_dir, "incidents")
    star = publishing.load_parquet_star(
        spark, extract_path, new_temp_path(spark, "output")
    )
    return union_all(
        profile_table(table).select(lit(name).alias("table_name"), "*")
        for name, table in star.tables.items()
    )


def _published_reports_sql(source_format: str, source_table: str) -> str:
    def column_expr(column: str) -> str:
        is_trimmed = source_format == "csv" and SQL_TYPES.get(column) == "string"
        return f"{_csv_round_trip_sql(column)} AS {column}" if is_trimmed else column

    ctes = ", ".join(
        f"{name} AS (SELECT {', '.join(map(column_expr, _COLUMNS[name]))} FROM {table})"
        for name, table in star_tables_sql(source_table).items()
        if name != "dim_date"
    )
    reports_sql = standard_reports_sql("Total Descent", "Total Sex")
    return f"WITH {ctes} SELECT '{source_format}' AS source, * FROM {reports_sql}"


PUBLISHED_STAR_REPORTS_SQL = (
    f"WITH exported AS MATERIALIZED {PARSED_EXPORT} FROM "
    + union_all_sql(
        [
            _published_reports_sql("csv", "exported"),
            _published_reports_sql("parquet", "incidents"),
        ]
    )
)


def published_star_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish CSV and Parquet star schemas, then run the SQL reports on each in a new session."""
    star_dirs = {
        source: new_temp_path(spark, "output") for source in ("csv", "parquet")
    }
    export = restore_export(
        read_line_archive(spark, data_dir), new_temp_path(spark, "export")
    )
    publishing.run_star_etl(spark, export, star_dirs["csv"], RESTORED)
    publishing.load_parquet_star(
        spark, table_path(data_dir, "incidents"), star_dirs["parquet"]
    )

    reader_session = spark.newSession()
    results_dir = new_temp_path(spark, "output")
    union_all(
        union_reports(run_published_reports(reader_session, star_dir)).selectExpr(
            f"'{source}' AS source", "*"
        )
        for source, star_dir in star_dirs.items()
    ).write.parquet(results_dir)
    return spark.read.parquet(results_dir)


STAR_REPUBLISH_SQL = f"WITH exported AS MATERIALIZED {PARSED_EXPORT} FROM " + union_all_sql(
    f"""SELECT '{name}' AS table_name, count(*) AS rows_before, count(*) AS rows_stopped,
        (SELECT count(*) FROM {_STAR_SQL[name]}) AS rows_after FROM {table}"""
    for name, table in star_tables_sql("exported").items()
)


def star_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the archive's star schema with the extract's, simulating an interrupted publish.

    The first run stops after writing half of the tables, and the second resumes from there.
    Returns the row counts visible to readers before, at the interruption and after completion.
    """
    releases = publishing.get_star_releases(spark, new_temp_path(spark, "output"))
    archived = stage(parse_lines(read_line_archive(spark, data_dir)))
    publishing.republish_star(archived, releases, "archive")
    before = releases.read()

    incidents = read_incidents(spark, data_dir)
    tables = build_star(incidents).sorted_tables
    releases.write(
        "extract", {name: tables[name] for name in STAR_TABLES[: len(STAR_TABLES) // 2]}
    )
    interrupted = releases.read()

    publishing.republish_star(incidents, releases, "extract")
    return _count_table_rows(
        rows_before=before, rows_stopped=interrupted, rows_after=releases.read()
    )


def _count_table_rows(**snapshots: Mapping[str, DataFrame]) -> DataFrame:
    tagged_rows = union_all(
        table.selectExpr(f"'{name}' AS table_name", f"'{snapshot}' AS moment")
        for snapshot, tables in snapshots.items()
        for name, table in tables.items()
    )
    counts = tagged_rows.groupBy("table_name").pivot("moment", list(snapshots)).count()
    return reindex_summary(counts, "table_name", STAR_TABLES).fillna(0)


STAR_SIZES_SQL = "FROM " + union_all_sql(
    f"""SELECT '{name}' AS table_name, count(*) AS row_count,
        count(DISTINCT {TABLE_KEYS[name]}) AS distinct_keys FROM {table}"""
    for name, table in _STAR_SQL.items()
)


def global_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the star schema as global temp views and return their row and key counts."""
    register_global_views(precompute_star(read_incidents(spark, data_dir)).tables)
    return count_star_rows_and_keys(
        {name: spark.table(f"global_temp.{name}") for name in STAR_TABLES}
    )


def session_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the star schema as session temp views and return their row and key counts."""
    register_session_views(precompute_star(read_incidents(spark, data_dir)).tables)
    return count_star_rows_and_keys({name: spark.table(name) for name in STAR_TABLES})


CSV_SINK_SQL = "SELECT * REPLACE ({}) FROM incidents".format(
    ", ".join(
        f"{_csv_round_trip_sql(c)} AS {c}"
        for c, dtype in SQL_TYPES.items()
        if dtype == "string"
    )
)


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the extract as CSV and read it back."""
    output_dir = new_temp_path(spark, "output")
    write_csv(read_incidents(spark, data_dir), output_dir)
    return read_csv(spark, output_dir, INCIDENT_SCHEMA)


PARQUET_SINK_SQL = f"""
SELECT year, month, count(*) AS row_count, count(DISTINCT case_id) AS cases,
    min(date_key) AS first_key, max(date_key) AS last_key
FROM {INCIDENTS_WITH_DATES} GROUP BY ALL
"""


def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table partitioned by month, then overwrite the latest partition.

    Returns one summary row per partition.
    """
    incidents = read_incidents(spark, data_dir)
    output_dir = new_temp_path(spark, "output")
    fact = publishing.write_fact_by_month(incidents, output_dir)
    if latest_date := fact.agg(date_from_key(F.max("date_key"))).first()[0]:
        publishing.overwrite_month_partition(
            incidents, output_dir, latest_date.year, latest_date.month
        )
    return (
        publishing.read_fact_by_month(spark, output_dir)
        .groupBy("year", "month")
        .agg(
            count("*").alias("row_count"),
            count_distinct("case_id").alias("cases"),
            F.min("date_key").alias("first_key"),
            F.max("date_key").alias("last_key"),
        )
    )


FACT_COMPACTION_ROWS_SQL = f"""
SELECT year, count(*) AS rows_before, count(*) AS rows_stopped, count(*) AS rows_after,
    count(DISTINCT case_id) AS cases
FROM {INCIDENTS_WITH_DATES} GROUP BY ALL
"""


def fact_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table by month, compact its files and return row and file stats per year.

    The first compaction run stops after half of the years, and the second resumes from there.
    """
    fact = YearPartitionedFact(spark, new_temp_path(spark, "output"))
    fact.append(read_incidents(spark, data_dir))
    before, files_before = fact.read(), fact.files()
    fact.compact(years=list(files_before)[: len(files_before) // 2])
    interrupted = fact.read()
    fact.compact()

    snapshots = {
        "rows_before": before,
        "rows_stopped": interrupted,
        "rows_after": fact.read(),
    }
    tagged_rows = union_all(
        table.selectExpr("year", f"'{snapshot}' AS moment")
        for snapshot, table in snapshots.items()
    )
    row_counts = tagged_rows.groupBy("year").pivot("moment", list(snapshots)).count()
    case_ids = distinct_keys(snapshots["rows_after"], ["year", "case_id"])
    case_counts = case_ids.groupBy("year").agg(count("case_id").alias("cases"))
    file_stats = [
        (
            year,
            len(files_before[year]),
            len(files_after),
            sum(files_before[year].values()),
        )
        for year, files_after in fact.files().items()
    ]
    schema = "year int, files_before long, files_after long, bytes_before long"
    metrics = union_all(
        [row_counts, case_counts, create_literal_df(spark, file_stats, schema)]
    )
    return metrics.groupBy("year").agg(
        *(F.max(name).alias(name) for name in metrics.columns[1:])
    )
