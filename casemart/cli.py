"""Run the library's jobs from a shell or through spark-submit."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from casemart import queries
from casemart.model import FEED_SCHEMA
from casemart.operators.counting import count_by
from casemart.plans import columns, integrity, loading, profiling, publishing
from casemart.plans.compaction import TARGET_FILE_BYTES, YearPartitionedFact
from casemart.plans.incremental import DimensionStore, FactStore, MonthlyReport
from casemart.plans.refreshing import IncrementalStar
from casemart.plans.reports import union_reports
from casemart.plans.sql_reports import run_published_reports
from casemart.session import build_session
from casemart.sources.exports import (
    STANDARD,
    Dialect,
    read_export,
    read_lines,
    with_file_header,
)
from casemart.sources.sinks import write_parquet
from casemart.sources.tables import read_extract
from casemart.streaming.feed import (
    CaseState,
    CodeValidationJob,
    FeedArchive,
    MonthlyCounts,
)
from casemart.streaming.incidents import AreaWindows, StarLoad, TopCrimes
from casemart.streaming.inputs import read_export_stream, read_parquet_stream

Arguments = argparse.Namespace
Query = Callable[[SparkSession, str], DataFrame]

_EXPORT_READERS = {
    "declared": read_export,
    "repaired": loading.read_repaired,
    "inferred": loading.read_inferred,
}
_ROW_JOBS = {
    "star-load": StarLoad,
    "top-crimes": TopCrimes,
    "area-windows": AreaWindows,
}
_FEED_JOBS = {
    "archive": FeedArchive,
    "case-state": CaseState,
    "monthly-counts": MonthlyCounts,
}


def etl(spark: SparkSession, args: Arguments) -> DataFrame:
    """turn export files into the star's tables and the reports, as text"""
    return publishing.run_star_etl(
        spark,
        args.input,
        args.output,
        _build_dialect(args),
        reader=_EXPORT_READERS[args.types],
        date_format=args.date_format,
        single_files=args.single_files,
    )


def check(spark: SparkSession, args: Arguments) -> DataFrame:
    """profile export files"""
    return profiling.check_raw_data(
        spark, args.input, _build_dialect(args), _EXPORT_READERS[args.types]
    )


def check_columns(spark: SparkSession, args: Arguments) -> DataFrame:
    """profile every column that delimited files have, going by each file's own header"""
    profile = columns.profile_files(spark, args.input, _build_dialect(args))
    return profile.orderBy("is_expected", "column_name")


def infer(spark: SparkSession, args: Arguments) -> DataFrame:
    """store export files as a Parquet table, in the types that their values have"""
    output = f"{args.output}/Inferred/incidents"
    return columns.profile_typed(
        loading.load_inferred(spark, args.input, output, _build_dialect(args))
    )


def quarantine(spark: SparkSession, args: Arguments) -> DataFrame:
    """load export files strictly, setting bad lines aside"""
    dialect = with_file_header(spark, args.input, _build_dialect(args))
    lines = read_lines(spark, args.input, dialect)
    stored = loading.load_strictly(lines, f"{args.output}/Screened/lines", dialect)
    return count_by(stored.quarantined, "reason", "column_name")


def validate(spark: SparkSession, args: Arguments) -> DataFrame:
    """check a Parquet extract's rows, setting bad ones aside"""
    incidents = read_extract(spark, args.input)
    stored = integrity.validate(incidents, f"{args.output}/Screened/incidents")
    return integrity.summarize_validation(stored)


def load(spark: SparkSession, args: Arguments) -> DataFrame:
    """store a Parquet extract as the star's Parquet tables"""
    return profiling.count_star_rows_and_keys(
        publishing.load_parquet_star(spark, args.input, args.output).tables
    )


def report(spark: SparkSession, args: Arguments) -> None:
    """deliver the reports from a star that 'etl' or 'load' stored"""
    publishing.publish_reports(publishing.read_star(spark, args.input), args.output)


def answer(spark: SparkSession, args: Arguments) -> DataFrame:
    """answer the five SQL reports from a star that 'etl' or 'load' stored"""
    return union_reports(run_published_reports(spark, args.input))


def refresh(spark: SparkSession, args: Arguments) -> DataFrame:
    """apply a delivery of the feed to a published star and its reports"""
    star = IncrementalStar(spark, f"{args.output}/Live")
    if args.extract and not star.releases.history():
        star.load(read_extract(spark, args.extract))
    star.refresh(spark.read.schema(FEED_SCHEMA).parquet(args.input))
    return star.read()["top10_crimes"]


def append(spark: SparkSession, args: Arguments) -> None:
    """add a Parquet extract to a fact that is stored by months"""
    YearPartitionedFact(spark, args.output).append(read_extract(spark, args.input))


def compact(spark: SparkSession, args: Arguments) -> None:
    """merge the small files that 'append' left"""
    YearPartitionedFact(spark, args.input).compact(args.target_bytes)


def republish(spark: SparkSession, args: Arguments) -> None:
    """publish a Parquet extract as a release of the star, or finish a stopped one"""
    releases = publishing.get_star_releases(spark, args.output)
    publishing.republish_star(read_extract(spark, args.input), releases, args.release)


def merge(spark: SparkSession, args: Arguments) -> DataFrame:
    """merge a delivery of the feed into the fact, the dimensions and the monthly report"""
    incidents = read_extract(spark, args.extract)
    delivery = spark.read.schema(FEED_SCHEMA).parquet(args.input)
    dimensions = DimensionStore(spark, f"{args.output}/Current")
    fact = FactStore(spark, f"{args.output}/Current/fact_cases")
    monthly = MonthlyReport(incidents, f"{args.output}/Current/monthly_report")
    if not fact.is_loaded():
        dimensions.load(incidents)
        fact.load(incidents)
    dimensions.merge(delivery)
    fact.merge(delivery)
    monthly.refresh(delivery)
    return monthly.read().orderBy("year", "month")


def stream_rows(spark: SparkSession, args: Arguments) -> None:
    """keep tables current as export files arrive in a folder"""
    rows = read_export_stream(
        spark, args.input, with_file_header(spark, args.input, _build_dialect(args))
    )
    _ROW_JOBS[args.job](spark, args.output).start(rows, args.every).awaitTermination()


def stream_feed(spark: SparkSession, args: Arguments) -> None:
    """keep tables current as Parquet files of the feed arrive in a folder"""
    feed = read_parquet_stream(spark, args.input, FEED_SCHEMA)
    _FEED_JOBS[args.job](spark, args.output).start(feed, args.every).awaitTermination()


def stream_check(spark: SparkSession, args: Arguments) -> None:
    """check arriving feed records against an extract's codes and labels"""
    feed = read_parquet_stream(spark, args.input, FEED_SCHEMA)
    job = CodeValidationJob(read_extract(spark, args.extract), args.output)
    job.start(feed, args.every).awaitTermination()


def query(spark: SparkSession, args: Arguments) -> DataFrame:
    """run a ready-made query over a data folder"""
    result = discover_queries()[args.name](spark, args.input)
    return (
        write_parquet(result, f"{args.output}/{args.name}") if args.output else result
    )


def discover_queries() -> dict[str, Query]:
    """The public functions of the ``queries`` package, by name."""
    found = {}
    for entry in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        for name, value in vars(importlib.import_module(entry.name)).items():
            is_own = inspect.isfunction(value) and value.__module__ == entry.name
            if (
                is_own
                and name[0] != "_"
                and "data_dir" in inspect.signature(value).parameters
            ):
                found[name] = value
    return found


def parse_arguments(argv: Sequence[str] | None = None) -> Arguments:
    parser = argparse.ArgumentParser(prog="casemart", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(job: Callable, *paths: str) -> argparse.ArgumentParser:
        name = job.__name__.replace("_", "-")
        command = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(run=job)
        for path in ("input", *paths):
            command.add_argument(f"--{path}", required=True, metavar="PATH")
        command.add_argument(
            "--show", type=int, default=100, help="rows of the result to print"
        )
        command.add_argument(
            "--conf", action="append", default=[], metavar="SETTING=VALUE"
        )
        return command

    def add_dialect(command: argparse.ArgumentParser) -> argparse.ArgumentParser:
        command.add_argument("--separator", default=STANDARD.separator)
        command.add_argument("--null-marker", default=STANDARD.null_marker)
        command.add_argument("--escape", default=STANDARD.escape)
        return command

    def add_stream(job: Callable, *paths: str) -> argparse.ArgumentParser:
        command = add(job, "output", *paths)
        command.add_argument(
            "--every", help="keep running, and look for files at this interval"
        )
        return command

    etl_command = add_dialect(add(etl, "output"))
    etl_command.add_argument("--types", choices=_EXPORT_READERS, default="declared")
    etl_command.add_argument(
        "--date-format", help="a Spark pattern, if dates aren't ISO"
    )
    etl_command.add_argument(
        "--single-files", action="store_true", help="one file per table"
    )
    add_dialect(add(check)).add_argument(
        "--types", choices=_EXPORT_READERS, default="declared"
    )
    add_dialect(add(check_columns))
    add_dialect(add(infer, "output"))
    add_dialect(add(quarantine, "output"))
    add(validate, "output")
    add(load, "output")
    add(report, "output")
    add(answer)
    add(refresh, "output").add_argument(
        "--extract", metavar="PATH", help="needed the first time"
    )
    add(append, "output")
    add(compact).add_argument("--target-bytes", type=int, default=TARGET_FILE_BYTES)
    add(republish, "output").add_argument(
        "--release", required=True, help="a name for the extract"
    )
    add(merge, "output", "extract")
    add_dialect(add_stream(stream_rows)).add_argument("job", choices=_ROW_JOBS)
    add_stream(stream_feed).add_argument("job", choices=_FEED_JOBS)
    add_stream(stream_check, "extract")
    query_command = add(query)
    available = discover_queries()
    query_command.formatter_class = argparse.RawDescriptionHelpFormatter
    query_command.epilog = "queries:\n" + "\n".join(
        f"  {name}\n      {function.__doc__.splitlines()[0]}"
        for name, function in sorted(available.items())
    )
    query_command.add_argument("name", choices=available, metavar="NAME")
    query_command.add_argument(
        "--output", metavar="PATH", help="also store the result under it"
    )
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_arguments(argv)
    settings = dict(setting.split("=", 1) for setting in args.conf)
    result = args.run(build_session("casemart", settings), args)
    if result is not None:
        result.show(args.show, truncate=False)


def _build_dialect(args: Arguments) -> Dialect:
    return Dialect(args.separator, args.null_marker, args.escape)
