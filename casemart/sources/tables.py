"""Readers for the three input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from casemart.model import FEED_SCHEMA, INCIDENT_SCHEMA, LINE_SCHEMA

SCHEMAS = {
    "incidents": INCIDENT_SCHEMA,
    "incident_lines": LINE_SCHEMA,
    "incident_feed": FEED_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read incident rows from any Parquet file or directory."""
    return spark.read.schema(INCIDENT_SCHEMA).parquet(path)


def read_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the denormalized extract: typed but not cleaned, nominally one row per incident."""
    return read_table(spark, data_dir, "incidents")


def read_line_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of past export files, each with its source file and position."""
    return read_table(spark, data_dir, "incident_lines")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the post-extract change feed. Case versions may be late, out of order or duplicated."""
    return read_table(spark, data_dir, "incident_feed")
