"""Tables that are maintained incrementally from the change feed.

Merges are idempotent, accept batches in any order and are safe to interrupt: readers always see a
complete table, and retrying the same batch finishes the update.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when
from pyspark.sql.types import StringType

from casemart.model import (
    DIMENSIONS,
    FACT_COLUMNS,
    VERSION_ORDER,
    Dimension,
    build_schema,
)
from casemart.operators.counting import count_by, sum_by, total
from casemart.operators.joins import join_on, lookup
from casemart.operators.reshaping import unpivot_rows, union_all
from casemart.operators.versions import prune_by_batch_keys, get_newer_versions
from casemart.plans.feed import get_case_versions, exclude_withdrawn
from casemart.plans.star import build_code_dimensions, fact_rows, with_month
from casemart.session import run_concurrently
from casemart.sources.sinks import (
    append_parquet,
    create_empty_dataframe,
    read_parquet_or_empty,
    write_parquet,
)
from casemart.sources.versioned import VersionedTable
from casemart.workspace import stage

_VERSION_COLUMNS = (*VERSION_ORDER, "withdrawn")


class FactStore:
    """The fact table, maintained by upserting the latest version of each changed case.

    Withdrawn cases are kept as tombstones so that a late-arriving older version can't restore them.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = build_schema(*FACT_COLUMNS, *_VERSION_COLUMNS)
        self.table = VersionedTable(spark, path, schema, keys=("case_id",))

    def is_loaded(self) -> bool:
        return self.table.last_version() >= 0

    def load(self, incidents: DataFrame, sizes: DataFrame | None = None) -> None:
        """Initialize the table from an extract, treating its rows as older than any feed record.

        See :meth:`VersionedTable.load` for ``sizes``.
        """
        self.table.load(
            fact_rows(incidents).to(self.table.schema), self._next_version(), sizes
        )

    def merge(self, batch: DataFrame) -> None:
        """Upsert a batch, writing only the cases that it changes."""
        version = self._next_version()
        self.table.upsert(self.changes(batch, version - 1), version)

    def changes(self, batch: DataFrame, version: int) -> DataFrame:
        """Return the rows that a batch would upsert into the given table version."""
        incoming = fact_rows(get_case_versions(batch), *_VERSION_COLUMNS)
        existing = self.table.read_unmerged(version).filter("record_id IS NOT NULL")
        existing = existing.select("case_id", *VERSION_ORDER)
        return get_newer_versions(incoming, existing, "case_id", VERSION_ORDER).drop(
            "previous"
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the fact table with each row's source ``record_id`` (null for extract rows)."""
        return exclude_withdrawn(self.table.read(version)).select(
            *FACT_COLUMNS, "record_id"
        )

    def _next_version(self) -> int:
        return self.table.last_version() + 1


class DimensionStore:
    """Append-only storage for the code-label pairs of the six code dimensions.

    A pair's ``origin`` is 'kept' if it was in the extract, 'new_label' if only its code was, and
    'new_code' otherwise.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def load(self, incidents: DataFrame) -> None:
        """Initialize the dimensions from an extract's code-label pairs."""
        pairs = build_code_dimensions(incidents)

        def write_dimension(dimension: Dimension) -> None:
            initial_pairs = pairs[dimension].withColumn("origin", lit("kept"))
            write_parquet(initial_pairs, self._folder(dimension))

        run_concurrently(self.spark, write_dimension, DIMENSIONS)

    def merge(self, batch: DataFrame) -> None:
        """Append the batch's code-label pairs that aren't already stored."""
        pairs = build_code_dimensions(exclude_withdrawn(batch))

        def append_new_pairs(dimension: Dimension) -> None:
            existing = self.read(dimension)
            new_pairs = join_on(
                pairs[dimension], existing, dimension.columns, "anti", null_safe=True
            )
            if new_pairs.isEmpty():
                return
            extract_codes = (
                existing.filter("origin = 'kept'")
                .select(dimension.code, "origin")
                .distinct()
            )
            joined = join_on(
                new_pairs, extract_codes, [dimension.code], "left", null_safe=True
            )
            origin = when(isnull("origin"), "new_code").otherwise("new_label")
            append_parquet(joined.withColumn("origin", origin), self._folder(dimension))

        run_concurrently(self.spark, append_new_pairs, DIMENSIONS)

    def read(self, dimension: Dimension) -> DataFrame:
        schema = build_schema(*dimension.columns).add("origin", StringType())
        return read_parquet_or_empty(self.spark, self._folder(dimension), schema)

    def read_all(self) -> DataFrame:
        """Return the union of all dimensions, with codes cast to strings."""
        return union_all(
            self.read(dimension).select(
                lit(dimension.name).alias("dimension"),
                col(dimension.code).cast("string").alias("code"),
                col(dimension.label).alias("label"),
                "origin",
            )
            for dimension in DIMENSIONS
        )

    def _folder(self, dimension: Dimension) -> str:
        return f"{self.path}/{dimension.table}"


class CaseGroupStore:
    """A ledger of the group each case is counted in, used to retract counts after a correction.

    The ledger is committed before the aggregate it backs, under the same version number, and is
    only read up to the previous version. An update interrupted between the two writes is therefore
    replayed on retry.
    """

    def __init__(
        self, spark: SparkSession, path: str, group_columns: Sequence[str]
    ) -> None:
        self.groups = tuple(group_columns)
        schema = build_schema("case_id", *_VERSION_COLUMNS, *group_columns)
        self.table = VersionedTable(spark, path, schema, keys=("case_id",))

    def record(self, batch: DataFrame, version: int) -> DataFrame:
        """Upsert the cases that a batch changes and return them with their ``previous`` entry."""
        incoming = with_month(get_case_versions(batch)).select(*self.table.schema.names)
        existing = self.table.read_unmerged(version - 1)
        changes = stage(
            get_newer_versions(incoming, existing, "case_id", VERSION_ORDER)
        )
        self.table.upsert(changes, version)
        return changes

    def net_counts(self, changes: DataFrame) -> DataFrame:
        """Return the net change in each group's case count."""

        def build_delta(prefix: str, sign: int) -> dict[str, Column]:
            group_columns = {column: col(prefix + column) for column in self.groups}
            return {**group_columns, "n": when(~col(prefix + "withdrawn"), sign)}

        deltas = unpivot_rows(
            changes, [build_delta("", 1), build_delta("previous.", -1)]
        )
        return sum_by(deltas.filter("n IS NOT NULL"), *self.groups)


class MonthlyReport:
    """Monthly incident counts from the extract, with the feed's removals and additions.

    The extract is scanned once, and the month of each row is stored, sorted by case ID.
    """

    _GROUPS = ("year", "month")
    _COUNTS = ("n_before", "n_removed", "n_added")

    def __init__(self, incidents: DataFrame, path: str) -> None:
        spark = incidents.sparkSession
        self.incidents = incidents
        self.ledger = CaseGroupStore(spark, f"{path}/cases", self._GROUPS)
        extract_schema = build_schema("case_id", *self._GROUPS)
        self.extract = VersionedTable(
            spark, f"{path}/extract", extract_schema, keys=("case_id",)
        )
        report_schema = build_schema(*self._GROUPS, counts=self._COUNTS)
        self.table = VersionedTable(spark, f"{path}/report", report_schema)

    def load(self) -> None:
        """Write the initial report from the extract, unless a report already exists."""
        if self.table.last_version() < 0:
            self.extract.load(with_month(self.incidents), 0)
            baseline = self._months(self.extract.read(), "n_before")
            self._add_up(
                [create_empty_dataframe(self.table.spark, self.table.schema), baseline],
                0,
            )

    def refresh(self, batch: DataFrame) -> None:
        """Apply a batch. A case's extract rows are counted as removed the first time it changes."""
        self.load()
        version = self.table.last_version() + 1
        changes = self.ledger.record(batch, version)
        first_changes = changes.filter("previous IS NULL").select("case_id")
        pruned_extract = prune_by_batch_keys(
            self.extract.read(), first_changes, ["case_id"]
        )
        superseded = lookup(pruned_extract, first_changes, ["case_id"], "semi")
        added = self.ledger.net_counts(changes).withColumnRenamed("n", "n_added")
        self._add_up(
            [self.table.read(), self._months(superseded, "n_removed"), added], version
        )

    def read(self) -> DataFrame:
        return self.table.read().selectExpr(
            "*", "n_before - n_removed + n_added AS n_after"
        )

    def _months(self, df: DataFrame, count_column: str) -> DataFrame:
        return count_by(df, *self._GROUPS).withColumnRenamed("n", count_column)

    def _add_up(self, partial_counts: Sequence[DataFrame], version: int) -> None:
        sums = (total(column).alias(column) for column in self._COUNTS)
        report = union_all(partial_counts).groupBy(*self._GROUPS).agg(*sums)
        self.table.replace(report.filter("n_before > 0 OR n_added > 0"), version)
