"""Spark session utilities: recommended settings, library settings and concurrent job execution."""

import math
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import dataclass
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 16

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # A job over all 13 tables has more stages than fit in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@dataclass(frozen=True)
class SizeSetting:
    """A size threshold, overridable by the Spark config of the same name. Never affects results."""

    name: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# Maximum measured size, in bytes, at which a lookup table is broadcast.
BROADCAST_BYTES = SizeSetting("spark.casemart.broadcastBytes", 64 * 1024 * 1024)
# Minimum rows per task when splitting work.
MIN_TASK_ROWS = SizeSetting("spark.casemart.minTaskRows", 50_000)
# Maximum total input file size, in bytes, at which a single task may sort a table.
SMALL_TABLE_BYTES = SizeSetting("spark.casemart.smallTableBytes", 1024 * 1024)
# Approximate row limit for a task that must hold its rows in memory.
MAX_TASK_ROWS = SizeSetting("spark.casemart.maxTaskRows", 2_000_000)
# Maximum rows per text file, since these files are not splittable on read.
TEXT_FILE_ROWS = SizeSetting("spark.casemart.textFileRows", 200_000)


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library does not require them."""
    options = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


def with_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Bind the DataFrame to a cloned session with config overrides, isolated from other jobs."""
    spark = df.sparkSession
    view_name = f"casemart_{uuid4().hex}"
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # A builder can leave SparkContext configs on a running session, which the clone rejects.
        with suppress(AnalysisException):
            session.conf.set(name, value)
    for name, value in settings.items():
        session.conf.set(name, value)
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces small ones."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def compute_task_count(spark: SparkSession, num_rows: int) -> int:
    """Return a task count: one per core given enough rows, or more to respect ``MAX_TASK_ROWS``."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, num_rows // MIN_TASK_ROWS.get(spark)
    )
    return max(1, parallelism, math.ceil(num_rows / MAX_TASK_ROWS.get(spark)))


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a Spark action per item concurrently, so small jobs use cores left idle by large ones.

    Results are returned in input order. A failure is raised only after all actions have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
