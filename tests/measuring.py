"""Test helpers for capturing Spark jobs, written DataFrames and write plans."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


@contextmanager
def started_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Capture the ids of Spark jobs started in the block. The list is populated on exit."""
    sc = spark.sparkContext
    group_id = uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids.extend(sc.statusTracker().getJobIdsForGroup(group_id))


@contextmanager
def written_frames() -> Iterator[dict[str, DataFrame]]:
    """Capture each DataFrame written to Parquet in the block, keyed by output directory name."""
    original_write = DataFrameWriter.parquet
    dfs_by_dir = {}

    def capture_and_write(writer, path, **options):
        dfs_by_dir[path.rpartition("/")[2]] = writer._df
        original_write(writer, path, **options)

    with patch.object(DataFrameWriter, "parquet", capture_and_write):
        yield dfs_by_dir


@contextmanager
def write_plans() -> Iterator[list[str]]:
    """Capture the plan of each partitioned Parquet write in the block, including implicit sorts."""
    original_write = DataFrameWriter.parquet
    plans = []

    def explain_and_write(writer, path, **options):
        if partition_columns := options.get("partitionBy"):
            df, spark = writer._df, writer._df.sparkSession
            df.limit(0).write.saveAsTable("explained", partitionBy=partition_columns)
            explain_sql = "EXPLAIN INSERT INTO explained BY NAME SELECT * FROM {frame}"
            plans.append(spark.sql(explain_sql, frame=df).first()[0])
            spark.sql("DROP TABLE explained")
            assert "WriteFiles" in plans[-1], plans[-1]
        original_write(writer, path, **options)

    with patch.object(DataFrameWriter, "parquet", explain_and_write):
        yield plans
