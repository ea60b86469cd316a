"""ETL jobs that build the star schema and its reports and publish them as files and views."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit, monotonically_increasing_id

from casemart.folders import is_write_complete, read_text_file, write_text_file
from casemart.model import FACT_COLUMNS, STAR_TABLES, TABLE_HEADERS, build_schema
from casemart.operators.counting import total
from casemart.operators.reshaping import create_literal_df, union_all
from casemart.plans.reports import (
    REPORT_GRAINS,
    build_standard_reports,
    with_display_headers,
)
from casemart.plans.star import Star, fact_rows, precompute_star, with_date, with_month
from casemart.session import run_concurrently
from casemart.sources.exports import STANDARD, Dialect, ExportReader, read_export
from casemart.sources.releases import ReleaseStore
from casemart.sources.sinks import read_csv, write_csv, write_parquet
from casemart.sources.tables import read_extract
from casemart.sources.views import quoted, register_sql_view
from casemart.workspace import short_lived_workspace, stage

_REPORT_FIELDS = ("field_1", "field_2", "field_3", "field_4")
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Sidecar file that stores the header and data type of each column in a table's CSV files.
_COLUMNS_METADATA_FILE = "_columns.json"
_HEADER_TO_COLUMN = {header: column for column, header in TABLE_HEADERS.items()}


def get_table_folder(table_name: str) -> str:
    """Return the path of a table or report, relative to the output folder."""
    return f"Reports/{table_name}" if _is_report(table_name) else f"Schema/{table_name}"


def run_star_etl(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    dialect: Dialect = STANDARD,
    *,
    reader: ExportReader = read_export,
    date_format: str | None = None,
    single_files: bool = False,
) -> DataFrame:
    """Run the end-to-end ETL: parse the export files once, then call :func:`publish_star`."""
    with short_lived_workspace(spark):
        incidents = with_date(reader(spark, input_path, dialect), date_format)
        return publish_star(stage(incidents), output_path, single_files=single_files)


def publish_star(
    incidents: DataFrame, output_path: str, *, single_files: bool = False
) -> DataFrame:
    """Publish the eight tables and five reports as CSV files and views, and return the manifest.

    One scan writes the fact table. A second computes the dimensions and all report aggregates.
    """
    star = precompute_star(incidents, REPORT_GRAINS)
    tables = {**format_tables_for_display(star), **format_reports_for_display(star)}
    return publish_tables(tables, output_path, single_files=single_files)


def publish_reports(star: Star, output_path: str) -> dict[str, DataFrame]:
    """Publish only the five reports and return them."""
    reports = format_reports_for_display(star)
    publish_tables(reports, output_path)
    return reports


def format_tables_for_display(star: Star) -> dict[str, DataFrame]:
    """Return the star schema tables with columns renamed to match the export file headers."""
    tables = star.sorted_tables
    return {name: df.withColumnsRenamed(TABLE_HEADERS) for name, df in tables.items()}


def format_reports_for_display(star: Star) -> dict[str, DataFrame]:
    """Return the standard reports with columns renamed to their display headers."""
    return {
        name: with_display_headers(report)
        for name, report in build_standard_reports(star).items()
    }


def publish_tables(
    tables: Mapping[str, DataFrame], output_path: str, *, single_files: bool = False
) -> DataFrame:
    """Write tables as CSV and register the output folders as views.

    Each report is written as a single file, preserving its sort order. Star schema tables are
    written in parallel unless ``single_files`` is set, which is meant for small extracts. Returns a
    manifest with each folder's row count and each report's count total, observed during the write.
    """
    spark = next(iter(tables.values())).sparkSession

    def write_table(name: str) -> tuple:
        df = tables[name]
        folder = f"{output_path}/{get_table_folder(name)}"
        metrics = Observation()
        n_total = total(df[-1]) if _is_report(name) else lit(None).cast("long")
        single_file = single_files or _is_report(name)
        output_df = df.coalesce(1) if single_file else df
        observed_df = output_df.observe(
            metrics, count("*").alias("rows"), n_total.alias("n")
        )
        write_csv(observed_df, folder, single_file=single_file)
        write_text_file(
            spark, f"{folder}/{_COLUMNS_METADATA_FILE}", json.dumps(df.dtypes)
        )
        _register_views(spark, output_path, name)
        return name, get_table_folder(name), metrics.get["rows"], metrics.get["n"]

    schema = "table_name string, folder string, row_count long, n_total long"
    return create_literal_df(
        spark, run_concurrently(spark, write_table, tables), schema
    )


def read_report_lines(
    spark: SparkSession, output_path: str, names: Iterable[str]
) -> DataFrame:
    """Read published reports as numbered lines split into fields. The header is line 0."""
    schema = ", ".join(f"{field} string" for field in _REPORT_FIELDS)
    # Each report is a single file read by one task, so the ID's lower 33 bits are the line number.
    line_no = monotonically_increasing_id() % 2**33
    return union_all(
        read_csv(
            spark, f"{output_path}/{get_table_folder(name)}", schema, header=False
        ).select(lit(name).alias("report"), line_no.alias("line_no"), *_REPORT_FIELDS)
        for name in names
    )


def load_parquet_star(spark: SparkSession, input_path: str, output_path: str) -> Star:
    """Load a Parquet extract into the star schema's eight Parquet tables and register views."""
    return write_star(precompute_star(read_extract(spark, input_path)), output_path)


def write_star(star: Star, output_path: str) -> Star:
    """Overwrite the Parquet tables and their views, and return the stored star schema."""
    spark = star.fact.sparkSession
    tables = star.sorted_tables

    def write_table(name: str) -> DataFrame:
        stored_df = write_parquet(
            tables[name], f"{output_path}/{get_table_folder(name)}"
        )
        _register_views(spark, output_path, name)
        return stored_df

    return Star.of(dict(zip(tables, run_concurrently(spark, write_table, tables))))


def read_star(spark: SparkSession, output_path: str) -> Star:
    """Read the star schema currently published under ``output_path``, as CSV or Parquet."""
    tables = run_concurrently(
        spark,
        lambda name: spark.sql(_build_scan_sql(spark, output_path, name)),
        STAR_TABLES,
    )
    return Star.of(dict(zip(STAR_TABLES, tables)))


def register_star_views(spark: SparkSession, output_path: str) -> None:
    """Register the published tables as session views that reflect reloads in the same format."""

    def register_view(name: str) -> None:
        register_sql_view(
            spark, name, _build_scan_sql(spark, output_path, name), shared=False
        )

    run_concurrently(spark, register_view, STAR_TABLES)


def get_star_releases(spark: SparkSession, path: str) -> ReleaseStore:
    """Return the release store for the star schema at ``path``."""
    return ReleaseStore(spark, path, STAR_TABLES)


def republish_star(incidents: DataFrame, releases: ReleaseStore, release: str) -> None:
    """Build a release from an extract and switch readers to it once all tables are written.

    To resume an interrupted run, retry with the same release name. Completed tables are reused, so
    the name must identify exactly one extract, for example by its date.
    """
    if releases.missing(release):
        releases.write(release, precompute_star(incidents).sorted_tables)
    releases.switch_to(release)


def write_fact_by_month(incidents: DataFrame, path: str) -> DataFrame:
    """Write the fact table partitioned by year and month. Undated rows go to the null partition."""
    return write_parquet(
        build_monthly_fact(incidents), path, partition_by=("year", "month")
    )


def overwrite_month_partition(
    incidents: DataFrame, path: str, year: int | None, month: int | None
) -> None:
    """Overwrite one monthly partition of the fact table, even if no rows match.

    Pass ``None`` for both ``year`` and ``month`` to overwrite the partition of undated rows.
    """
    if year and "date" not in incidents.columns:
        # This predicate can be pushed down to the scan, so dates are only parsed for matching rows.
        incidents = incidents.filter(col("date_occured").contains(f"{year:04d}"))
    in_month = col("year").eqNullSafe(year) & col("month").eqNullSafe(month)
    df = build_monthly_fact(with_month(incidents).filter(in_month)).drop(
        "year", "month"
    )
    write_parquet(
        df, f"{path}/year={year or _NULL_PARTITION}/month={month or _NULL_PARTITION}"
    )


def read_fact_by_month(spark: SparkSession, path: str) -> DataFrame:
    """Read the partitioned fact table. Filters on ``year`` and ``month`` prune partitions."""
    return spark.read.schema(build_schema(*FACT_COLUMNS, "year", "month")).parquet(path)


def build_monthly_fact(incidents: DataFrame) -> DataFrame:
    """Build the fact table with ``year`` and ``month`` columns for a partitioned write."""
    # Rebalancing avoids many small files per month and splits months too large for one task.
    return fact_rows(with_month(incidents), "year", "month").hint(
        "rebalance", "year", "month"
    )


def _build_scan_sql(spark: SparkSession, output_path: str, name: str) -> str:
    """Build the SQL query that reads a published folder.

    Star schema tables get the same columns whether they are stored as CSV or Parquet.
    """
    folder = f"{output_path}/{get_table_folder(name)}"
    columns_json = read_text_file(spark, f"{folder}/{_COLUMNS_METADATA_FILE}")
    if columns_json is None:
        if not is_write_complete(spark, folder):
            raise FileNotFoundError(f"No whole table is published under {folder}")
        return f"SELECT * FROM parquet.{quoted(folder)}"
    aliases = {} if _is_report(name) else _HEADER_TO_COLUMN
    select_list = ", ".join(
        f"CAST({quoted(header)} AS {dtype}) AS {quoted(aliases.get(header, header))}"
        for header, dtype in json.loads(columns_json)
    )
    options = r"header = true, multiLine = true, lineSep = '\n'"
    return f"SELECT {select_list} FROM csv.{quoted(folder)} WITH ({options})"


def _register_views(spark: SparkSession, output_path: str, name: str) -> None:
    """Register a published folder as a global view, plus a session view for star schema tables."""
    query = _build_scan_sql(spark, output_path, name)
    register_sql_view(spark, name, query, shared=True)
    if not _is_report(name):
        register_sql_view(spark, name, query, shared=False)


def _is_report(table_name: str) -> bool:
    return not table_name.startswith(("dim_", "fact_"))
