"""Streaming jobs for the change feed, whose records may be late, out of order or duplicated."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct, year

from casemart.folders import glob_paths
from casemart.functions.dates import seconds_between
from casemart.model import FEED_SCHEMA, VERSION_ORDER, build_schema
from casemart.operators.counting import sum_by
from casemart.operators.joins import lookup
from casemart.operators.versions import get_new_records
from casemart.plans.feed import get_case_versions, exclude_withdrawn
from casemart.plans.incremental import CaseGroupStore
from casemart.plans.star import unpivot_dimensions
from casemart.sources.sinks import append_parquet, read_parquet_or_empty
from casemart.sources.versioned import VersionedTable
from casemart.streaming.job import UnboundedAggregateJob, StreamJob
from casemart.workspace import stage

LATE_AFTER_SECONDS = 24 * 60 * 60

_MONTH_COLUMN = "received_month"


class FeedArchive(StreamJob):
    """Archives full, deduplicated feed records, partitioned by ``is_late`` and month received."""

    schema = (
        build_schema(*FEED_SCHEMA.names)
        .add("lag_seconds", "long")
        .add("is_late", "boolean")
        .add(_MONTH_COLUMN, "integer")
    )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        lag = seconds_between(col("changed_at"), col("received_at"))
        with_lag = stream_df.withColumn("lag_seconds", lag)
        return _with_month(
            with_lag.withColumn("is_late", col("lag_seconds") > LATE_AFTER_SECONDS)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        _append_if_absent(
            batch_df, f"{self.output}/records", ["record_id"], partition_by=["is_late"]
        )

    def read(self) -> DataFrame:
        return read_parquet_or_empty(
            self.spark, f"{self.output}/records", self.schema
        ).drop(_MONTH_COLUMN)


class CodeValidationJob(StreamJob):
    """Stores a finding for each code or label in a record missing from the published dimensions."""

    schema = (
        build_schema("record_id")
        .add("dimension", "string")
        .add("case_id", "long")
        .add("code", "string")
        .add("label", "string")
        .add("finding", "string")
        .add(_MONTH_COLUMN, "integer")
    )

    def __init__(self, incidents: DataFrame, output: str) -> None:
        super().__init__(incidents.sparkSession, output)
        self.pairs = stage(
            unpivot_dimensions(incidents).filter("code IS NOT NULL").distinct()
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        id_columns = ["record_id", "case_id", _MONTH_COLUMN]
        return unpivot_dimensions(
            _with_month(exclude_withdrawn(stream_df)), id_columns
        ).filter("code IS NOT NULL")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        unmatched = lookup(
            batch_df, self.pairs, self.pairs.columns, "anti", null_safe=True
        )
        codes = self.pairs.selectExpr(
            "dimension", "code", "'unknown_label' AS finding"
        ).distinct()
        findings = lookup(unmatched, codes, ["dimension", "code"]).fillna(
            "unknown_code", ["finding"]
        )
        _append_if_absent(
            stage(findings), f"{self.output}/findings", ["record_id", "dimension"]
        )

    def read(self) -> DataFrame:
        findings = read_parquet_or_empty(
            self.spark, f"{self.output}/findings", self.schema
        )
        return findings.drop(_MONTH_COLUMN)


class CaseState(UnboundedAggregateJob):
    """Maintains one row per case with its latest version and first and last change timestamps.

    The state uses only min and max aggregates, so duplicates and arrival order do not affect it.
    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """

    _SHOWN = ("record_id", "withdrawn", "area_code", "crime_code", "case_status_code")

    keys = ("case_id",)
    schema = (
        build_schema("case_id", *_SHOWN)
        .add("first_changed", "timestamp_ntz")
        .add("last_changed", "timestamp_ntz")
    )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            get_case_versions(stream_df)
            .groupBy("case_id")
            .agg(
                max_by(struct(*self._SHOWN), struct(*VERSION_ORDER)).alias("latest"),
                F.min("changed_at").alias("first_changed"),
                F.max("changed_at").alias("last_changed"),
            )
            .select("case_id", "latest.*", "first_changed", "last_changed")
        )


class MonthlyCounts(StreamJob):
    """Maintains case counts per month and status, accounting for corrections and withdrawals.

    Each batch applies count deltas only for the cases it changes, avoiding a full recount.
    """

    _GROUPS = ("year", "month", "case_status_code")

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.ledger = CaseGroupStore(spark, f"{output}/cases", self._GROUPS)
        schema = build_schema(*self._GROUPS, counts=["n"])
        self.table = VersionedTable(spark, f"{output}/counts", schema)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= self.table.last_version():
            return
        deltas = self.ledger.net_counts(self.ledger.record(batch_df, batch_id))
        counts = sum_by(self.read().unionByName(deltas), *self._GROUPS)
        self.table.replace(counts.filter("n > 0"), batch_id)

    def read(self) -> DataFrame:
        return self.table.read()


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn(
        _MONTH_COLUMN, year("received_at") * 100 + F.month("received_at")
    )


def _append_if_absent(
    df: DataFrame, path: str, keys: Sequence[str], partition_by: Sequence[str] = ()
) -> None:
    """Append only rows whose keys are not in the table, making batch retries idempotent.

    Deduplicating against the target table catches arbitrarily late duplicates without growing
    streaming state. Duplicates keep their original ``received_at``, so only the month partitions
    present in the batch need to be read.
    """
    spark = df.sparkSession
    parent_glob = "*/" * len(partition_by)
    month_dirs = [
        month_dir
        for (month,) in df.select(_MONTH_COLUMN).distinct().collect()
        for month_dir in glob_paths(
            spark, f"{path}/{parent_glob}{_MONTH_COLUMN}={month}"
        )
    ]
    reader = spark.read.schema(df.select(*keys).schema).option(
        "recursiveFileLookup", True
    )
    new_df = (
        get_new_records(df, reader.parquet(*month_dirs), keys)
        if month_dirs
        else df.distinct()
    )
    append_parquet(new_df, path, [*partition_by, _MONTH_COLUMN])
