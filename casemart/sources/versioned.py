"""A versioned Parquet table that remains readable during writes."""

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id, zeroifnull
from pyspark.sql.types import LongType, StructField, StructType

from casemart.folders import (
    list_directory,
    is_write_complete,
    get_parquet_file_sizes,
    read_text_file,
    write_text_file,
)
from casemart.operators.counting import count_by, total
from casemart.operators.joins import lookup, sparse_lookup
from casemart.operators.versions import latest, prune_by_batch_keys
from casemart.session import MAX_TASK_ROWS, compute_task_count
from casemart.sources.sinks import create_empty_dataframe, write_parquet

_VERSION_FOLDER_PATTERN = re.compile(r"(\d+)\.(changes|full)")
_VERSION_COLUMN = "_version"


@dataclass(frozen=True)
class _Commit:
    version: int
    is_full: bool
    folder: str


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table stored as a full snapshot plus subsequent changes.

    Each commit writes a new directory, ``<version>.full`` or ``<version>.changes``, and is visible
    only once Spark marks it complete. An update's cost is therefore proportional to its own rows,
    and an interrupted write leaves the previous version intact. After ``max_changes`` upserts, the
    next one first compacts them into a new snapshot. Concurrent writers are not supported.

    Files are sorted by key to enable data skipping on key filters. A snapshot reuses unchanged
    files from earlier versions by listing them in a ``<version>.carried`` manifest.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: tuple[str, ...] = ()
    max_changes: int = 16

    def last_version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        commits = self._steps()
        return commits[0].version if commits else -1

    def replace(
        self,
        rows: DataFrame,
        version: int,
        reused_files: Mapping[str, int] | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Overwrite the table with ``rows`` plus any ``reused_files`` taken from :meth:`files`.

        ``partition_by`` names extra columns of ``rows`` that are used only to partition the output.
        """
        prefix = f"{self.path}/{version:010d}"
        if reused_files or read_text_file(self.spark, f"{prefix}.carried"):
            write_text_file(
                self.spark, f"{prefix}.carried", json.dumps(reused_files or {})
            )
        rows = self._sorted(rows.select(*self.schema.names, *partition_by))
        write_parquet(rows, f"{prefix}.full", partition_by)

    def load(
        self, rows: DataFrame, version: int, counts_df: DataFrame | None = None
    ) -> None:
        """Bulk load stored rows via :meth:`replace`, handling oversized input partitions.

        If a partition is too large for one task to sort, rows are first range-partitioned by key.
        Pass ``counts_df``, the row count ``n`` of each input partition, to avoid an extra scan.
        """
        if counts_df is None:
            counts_df = count_by(
                rows.select(spark_partition_id().alias("task")), "task"
            )
        num_rows, max_partition_rows = counts_df.agg(
            total("n"), zeroifnull(F.max("n"))
        ).first()
        if self.keys and max_partition_rows > MAX_TASK_ROWS.get(self.spark):
            # Add a salt column so that a skewed key can span range partitions.
            salt = F.hash(spark_partition_id(), *self.schema.names).alias("_from")
            rows = rows.select(*self.schema.names, salt)
            rows = rows.repartitionByRange(
                compute_task_count(self.spark, num_rows), *self.keys, "_from"
            )
        self.replace(rows, version)

    def upsert(self, rows: DataFrame, version: int) -> None:
        """Upsert ``rows``, which must be unique by key, replacing all matching stored rows."""
        if (
            sum(not commit.is_full for commit in self._steps(version - 1))
            >= self.max_changes
        ):
            self.compact(version - 1)
        changes = rows.select(
            *self.schema.names, lit(version).cast("long").alias(_VERSION_COLUMN)
        )
        write_parquet(self._sorted(changes), f"{self.path}/{version:010d}.changes")

    def compact(self, version: int | None = None) -> None:
        """Compact the changes up to a version into a snapshot that can be read without a join.

        Only files containing a changed key are rewritten. The output is range-partitioned by key.
        """
        commits = self._steps(version)
        if not commits or commits[0].is_full:
            return
        (snapshot, changes), reused_files = self._parts(version), self.files(version)
        if snapshot is not None:
            keys = prune_by_batch_keys(
                snapshot.select(*self.keys, "_metadata.file_name"), changes, self.keys
            )
            matched = lookup(
                keys, changes.select(*self.keys), self.keys, "semi", null_safe=True
            )
            file_names = {
                name for (name,) in matched.select("file_name").distinct().collect()
            }
            touched_files = [
                file for file in reused_files if file.rpartition("/")[2] in file_names
            ]
            snapshot = self._read([f"{self.path}/{file}" for file in touched_files])
            reused_files = {
                file: reused_files[file] for file in reused_files.keys() - touched_files
            }
        # Add a salt column so that a skewed key can span range partitions.
        rows = self._merged(snapshot, changes).withColumn("_from", spark_partition_id())
        self.replace(
            rows.repartitionByRange(*self.keys, "_from"),
            commits[0].version,
            reused_files,
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of a version, defaulting to the latest."""
        return self._merged(*self._parts(version))

    def read_unmerged(self, version: int | None = None) -> DataFrame:
        """Read the table without a join or shuffle. The result may include superseded rows."""
        return self._read(
            [path for commit in self._steps(version) for path in self._paths(commit)]
        )

    def files(self, version: int | None = None) -> dict[str, int]:
        """Return the byte size of each file in a version's snapshot, by table-relative path."""
        files = {}
        for commit in filter(lambda step: step.is_full, self._steps(version)):
            sizes, dir_name = (
                get_parquet_file_sizes(self.spark, commit.folder),
                commit.folder.rpartition("/")[2],
            )
            files = self._carried(commit) | {
                f"{dir_name}/{file}": size for file, size in sizes.items()
            }
        return files

    def superseded_folders(self) -> list[str]:
        """List directories not needed by the two latest versions, for a retention job to remove."""
        retained = self._steps(self.last_version() - 1)
        cutoff_dir = retained[-1].folder if retained else ""
        reused_files = {
            file
            for commit in (*retained, *self._steps())
            for file in self._carried(commit)
        }
        referenced_dirs = {
            f"{self.path}/{file.partition('/')[0]}" for file in reused_files
        }
        older_dirs = [
            commit.folder for commit in self._listing() if commit.folder < cutoff_dir
        ]
        return [path for path in older_dirs if path not in referenced_dirs]

    def _sorted(self, rows: DataFrame) -> DataFrame:
        return rows.sortWithinPartitions(*self.keys) if self.keys else rows

    def _carried(self, step: _Commit) -> dict[str, int]:
        manifest = step.is_full and read_text_file(
            self.spark, f"{self.path}/{step.version:010d}.carried"
        )
        return json.loads(manifest or "{}")

    def _paths(self, step: _Commit) -> list[str]:
        return [step.folder, *(f"{self.path}/{file}" for file in self._carried(step))]

    def _read(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _merged(
        self, snapshot: DataFrame | None, changes: DataFrame | None
    ) -> DataFrame:
        if changes is None:
            return (
                create_empty_dataframe(self.spark, self.schema)
                if snapshot is None
                else snapshot
            )
        latest_changes = latest(changes, self.keys, [_VERSION_COLUMN]).drop(
            _VERSION_COLUMN
        )
        if snapshot is None:
            return latest_changes
        unchanged = sparse_lookup(
            snapshot, changes.select(*self.keys), self.keys, "anti", null_safe=True
        )
        return unchanged.unionByName(latest_changes)

    def _listing(self) -> list[_Commit]:
        matches = map(
            _VERSION_FOLDER_PATTERN.fullmatch, list_directory(self.spark, self.path)
        )
        return [
            _Commit(int(match[1]), match[2] == "full", f"{self.path}/{match[0]}")
            for match in matches
            if match
        ]

    def _steps(self, version: int | None = None) -> list[_Commit]:
        """Return a version's completed commits, newest first, back to the most recent snapshot."""
        commits = []
        for commit in reversed(self._listing()):
            is_later = version is not None and commit.version > version
            if not is_later and is_write_complete(self.spark, commit.folder):
                commits.append(commit)
                if commit.is_full:
                    break
        return commits

    def _parts(self, version: int | None) -> tuple[DataFrame | None, DataFrame | None]:
        commits = self._steps(version)
        change_schema = StructType(
            [*self.schema, StructField(_VERSION_COLUMN, LongType())]
        )
        snapshot_paths = [
            path for commit in commits if commit.is_full for path in self._paths(commit)
        ]
        change_paths = [commit.folder for commit in commits if not commit.is_full]
        return (
            self._read(snapshot_paths) if snapshot_paths else None,
            (
                self.spark.read.schema(change_schema).parquet(*change_paths)
                if change_paths
                else None
            ),
        )
