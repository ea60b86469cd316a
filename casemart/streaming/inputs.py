"""Streaming file sources and helpers for replaying stored tables as streams."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from casemart.session import compute_task_count
from casemart.sources.exports import (
    RESTORED,
    STANDARD,
    Dialect,
    checked_lines,
    parse_lines,
    restore_export,
)
from casemart.sources.tables import read_line_archive, read_table, table_path
from casemart.workspace import new_temp_path

FILES_PER_BATCH = 1000


def read_export_stream(
    spark: SparkSession,
    path: str,
    dialect: Dialect = STANDARD,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream incident rows from export files as they arrive in a directory."""
    lines = _create_stream_reader(spark, files_per_batch).text(
        path, lineSep=dialect.line_end
    )
    return parse_lines(checked_lines(lines, dialect), dialect)


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream rows from Parquet files as they arrive in a directory."""
    return _create_stream_reader(spark, files_per_batch).schema(schema).parquet(path)


def replay_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    num_batches: int,
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Replay a stored table in roughly ``num_batches`` micro-batches to backfill a streaming job.

    Each batch consists of whole files. A table with enough files is read in place; otherwise it is
    first split into smaller files in the workspace.
    """
    df = read_table(spark, data_dir, name).select(*columns)
    path = table_path(data_dir, name)
    if len(df.inputFiles()) < max(num_batches, 2):
        path = new_temp_path(spark, name)
        df.write.option("maxRecordsPerFile", _rows_per_file(df, num_batches)).parquet(
            path
        )
    files = spark.read.schema(df.schema).parquet(path).inputFiles()
    return read_parquet_stream(
        spark, path, df.schema, _items_per_part(len(files), num_batches)
    )


def replay_export(spark: SparkSession, data_dir: str, num_batches: int) -> DataFrame:
    """Restore archived export lines to files and stream them in roughly ``num_batches`` batches."""
    archive = read_line_archive(spark, data_dir)
    path = restore_export(
        archive, new_temp_path(spark, "export"), _rows_per_file(archive, num_batches)
    )
    files = spark.read.text(path).inputFiles()
    return read_export_stream(
        spark, path, RESTORED, _items_per_part(len(files), num_batches)
    )


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    # Raise maxFileAge: by default Spark skips files more than a week older than the newest file.
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="100000d"
    )


def _rows_per_file(df: DataFrame, num_batches: int) -> int:
    """Return the number of rows per file that gives each batch one file per task."""
    rows_per_batch = _items_per_part(df.count(), num_batches)
    return _items_per_part(
        rows_per_batch, compute_task_count(df.sparkSession, rows_per_batch)
    )


def _items_per_part(num_items: int, num_parts: int) -> int:
    return max(1, math.ceil(num_items / num_parts))
