"""Writers and readers for CSV and Parquet tables."""

import secrets
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from casemart.folders import exists, get_file_size
from casemart.session import SMALL_TABLE_BYTES, TEXT_FILE_ROWS, with_settings

_ATTEMPT_ID_KEY = "mapreduce.job.application.attempt.id"
_SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_UNSORTED_WRITE_CONF = {
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Spark would otherwise run a union of single-partition inputs as one task.
    "spark.sql.unionOutputPartitioning": "false",
}


def write_csv(df: DataFrame, path: str, *, single_file: bool = False) -> None:
    """Overwrite a directory with UTF-8 CSV files, each with a header.

    Leading and trailing spaces and control characters are trimmed from strings. ``single_file``
    preserves row order but writes with one task, so it is meant for reports and other small tables.

    Otherwise, rows per file are capped: values may contain line breaks, so the files are not
    splittable on read.
    """
    if single_file:
        writer = df.coalesce(1).write
    else:
        writer = df.write.option(
            "maxRecordsPerFile", TEXT_FILE_ROWS.get(df.sparkSession)
        )
    writer.csv(path, mode="overwrite", header=True, lineSep="\n")


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, *, header: bool = True
) -> DataFrame:
    """Read CSV files written by :func:`write_csv`, including multiline values.

    If ``header`` is false, header lines are returned as data rows.
    """
    return spark.read.csv(path, schema, header=header, multiLine=True, lineSep="\n")


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a directory with a Parquet table and return a DataFrame that reads it back.

    A task that writes to only a few partitions uses concurrent file writers instead of buffering
    all its rows to sort them by partition.
    """
    out_df = with_settings(df, _UNSORTED_WRITE_CONF) if partition_by else df
    writer = out_df.write.option("partitionOverwriteMode", "static").option(
        _SUCCESS_MARKER_KEY, True
    )
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows to a Parquet table.

    Appends normally share a staging directory, so one could commit files left by a killed write.
    A random attempt ID isolates each append.
    """
    writer = df.write.option(_ATTEMPT_ID_KEY, secrets.randbits(31))
    writer.parquet(path, mode="append", partitionBy=list(partition_by))


def read_parquet_or_empty(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if the path does not exist."""
    if not exists(spark, path):
        return create_empty_dataframe(spark, schema)
    return spark.read.schema(schema).parquet(path)


def coalesce_if_small(df: DataFrame) -> DataFrame:
    """Repartition a file-backed DataFrame to one partition if its input files are small.

    Sorting multiple partitions evaluates them twice, because Spark first samples the range bounds.
    """
    spark = df.sparkSession
    input_bytes = sum(get_file_size(spark, unquote(uri)) for uri in df.inputFiles())
    return df.repartition(1) if input_bytes <= SMALL_TABLE_BYTES.get(spark) else df


def create_empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so joins with it are optimized away."""
    return spark.createDataFrame([], schema).limit(0)
