"""Base classes for streaming jobs with idempotent writes and a checkpoint under the output path."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from casemart.sources.versioned import VersionedTable
from casemart.workspace import short_lived_workspace

# Each state store partition writes files in every batch, no matter how little data it holds.
DEFAULT_SHUFFLE_PARTITIONS = 8

ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


class StreamJob(ABC):
    """A streaming job that keeps the tables in an output directory up to date.

    To resume a stopped job, restart it with the same directory. Spark then retries the unfinished
    batch, so :meth:`store` must be idempotent, even after a partial write.
    No job sets a watermark, because records can arrive years late and must not be dropped.
    """

    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark = spark
        self.output = output

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including any stateful operations."""
        return stream_df

    def settings(self) -> dict[str, str]:
        """Return Spark config overrides that apply only to this streaming query."""
        return {}

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the output tables with one micro-batch from :meth:`transform`."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as '1 minute', or else ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.output}/_checkpoint")
            .foreachBatch(self._run_batch)
            .trigger(**trigger)
        )
        with _override_conf(stream_df.sparkSession, self.settings()):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available input and block until the query terminates."""
        self.start(stream_df).awaitTermination()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_workspace(self.spark):
            self.store(batch_df, batch_id)


class AggregateJob(StreamJob):
    """Writes a streaming aggregation to a table with one version per batch."""

    schema: ClassVar[StructType]
    keys: ClassVar[tuple[str, ...]] = ()

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.table = VersionedTable(spark, f"{output}/table", self.schema, self.keys)

    @abstractmethod
    def write(self, agg_df: DataFrame, version: int) -> None:
        """Write a version of the table, evaluating ``agg_df`` exactly once."""

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > self.table.last_version():
            self.write(batch_df, batch_id)
        else:
            # Output is already written, but Spark only commits state when the batch is consumed.
            batch_df.write.format("noop").mode("append").save()

    def read(self) -> DataFrame:
        return self.table.read()


class BoundedAggregateJob(AggregateJob):
    """An aggregation with a bounded number of groups. Each batch overwrites the table."""

    output_mode = "complete"

    @abstractmethod
    def present(self, agg_df: DataFrame) -> DataFrame:
        """Build the output rows from the complete aggregation result."""

    def settings(self) -> dict[str, str]:
        """Use a small number of state partitions unless the session config overrides it."""
        return {
            _SHUFFLE_PARTITIONS_KEY: self.spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None)
            or str(DEFAULT_SHUFFLE_PARTITIONS)
        }

    def write(self, agg_df: DataFrame, version: int) -> None:
        self.table.replace(self.present(agg_df), version)


class UnboundedAggregateJob(AggregateJob):
    """An aggregation with unbounded cardinality. Each batch upserts changed groups by ``keys``."""

    output_mode = "update"

    def settings(self) -> dict[str, str]:
        """Use RocksDB state and at least one partition per core unless overridden in the session."""
        num_partitions = max(
            self.spark.sparkContext.defaultParallelism, DEFAULT_SHUFFLE_PARTITIONS
        )
        defaults = {
            **ROCKSDB_STATE_STORE_CONF,
            _SHUFFLE_PARTITIONS_KEY: str(num_partitions),
        }
        return {
            name: self.spark.conf.get(name, None) or value
            for name, value in defaults.items()
        }

    def write(self, agg_df: DataFrame, version: int) -> None:
        self.table.upsert(agg_df, version)


@contextmanager
def _override_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session config so that a query can copy it on startup."""
    original_conf = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
