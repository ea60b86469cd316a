"""Atomic multi-table publishing, so readers never see a mix of old and new tables."""

import json
import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from casemart.folders import (
    list_directory,
    create_marker,
    is_write_complete,
    read_text_file,
    write_text_file,
)
from casemart.session import run_concurrently
from casemart.sources.sinks import write_parquet

_RELEASE_NAME_PATTERN = re.compile(r"[A-Za-z0-9][\w.-]*")


@dataclass(frozen=True)
class ReleaseStore:
    """Stores named releases of a set of tables under one directory.

    Each release is written to ``releases/<name>`` and becomes visible to readers once an empty
    marker file, ``published/<number>-<name>``, references it. The highest number identifies the
    current release. Earlier releases are retained so in-flight queries can finish after a switch.
    Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    tables: tuple[str, ...]

    def missing(self, release: str) -> list[str]:
        """Return the names of the release's tables that are not fully written yet."""
        return [
            table
            for table in self.tables
            if not is_write_complete(self.spark, self._folder(release, table))
        ]

    def write(self, release: str, tables: Mapping[str, DataFrame]) -> None:
        """Write tables to a release, skipping those that are already complete."""
        run_concurrently(
            self.spark,
            lambda table: self._write_table(
                tables[table], self._folder(release, table)
            ),
            [table for table in self.missing(release) if table in tables],
        )

    def switch_to(self, release: str) -> None:
        """Make a complete release the current one. Switching to an earlier one rolls back."""
        if missing := self.missing(release):
            raise ValueError(f"Release {release} lacks {', '.join(missing)}")
        history = self.history()
        if history[-1:] != [release]:
            create_marker(
                self.spark, f"{self.path}/published/{len(history):08d}-{release}"
            )

    def history(self) -> list[str]:
        """Return release names in publication order, ending with the current release."""
        markers = list_directory(self.spark, f"{self.path}/published")
        return [marker.partition("-")[2] for marker in markers]

    def current(self) -> str:
        if not (history := self.history()):
            raise FileNotFoundError(f"Nothing is published under {self.path}")
        return history[-1]

    def read(
        self, release: str | None = None, tables: Collection[str] | None = None
    ) -> dict[str, DataFrame]:
        """Read tables from a release, defaulting to all tables of the current release."""
        release, tables = release or self.current(), (
            self.tables if tables is None else tables
        )
        table_dirs = [self._folder(release, table) for table in tables]
        return dict(
            zip(tables, run_concurrently(self.spark, self._read_table, table_dirs))
        )

    def _write_table(self, df: DataFrame, table_dir: str) -> None:
        # Write the schema file first so that a complete table always has a complete schema file.
        write_text_file(self.spark, f"{table_dir}.schema", df.schema.json())
        write_parquet(df, table_dir)

    def _read_table(self, table_dir: str) -> DataFrame:
        """Read a table using its saved schema, if present, to avoid a schema inference job."""
        reader = self.spark.read
        if schema_json := read_text_file(self.spark, f"{table_dir}.schema"):
            reader = reader.schema(StructType.fromJson(json.loads(schema_json)))
        return reader.parquet(table_dir)

    def _folder(self, release: str, table: str) -> str:
        if not _RELEASE_NAME_PATTERN.fullmatch(release):
            raise ValueError(
                f"{release!r} can't name a release: use letters, digits and . - _"
            )
        return f"{self.path}/releases/{release}/{table}"
