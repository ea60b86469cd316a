"""A fact table that is appended to in monthly files and can be compacted while it is being read."""

import math
import re
from collections import defaultdict
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod

from casemart.model import FACT_COLUMNS, build_schema
from casemart.operators.reshaping import union_all
from casemart.plans.publishing import build_monthly_fact
from casemart.sources.versioned import VersionedTable

TARGET_FILE_BYTES = 128 * 1024 * 1024

Year = int | None


class YearPartitionedFact:
    """The fact table partitioned by year. Each append or compaction commits one table version.

    Commits are atomic and files are never deleted, so readers always see each row exactly once,
    even after an interrupted write. Rows without a date have the year ``None``.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = VersionedTable(spark, path, build_schema(*FACT_COLUMNS))

    def append(self, incidents: DataFrame) -> None:
        """Append an extract's rows, writing separate files for each month."""
        version = self.table.last_version() + 1
        self.table.replace(
            build_monthly_fact(incidents),
            version,
            self.table.files(),
            ("year", "month"),
        )

    def read(self) -> DataFrame:
        """Return the rows with a ``year`` column, as a snapshot of the currently active files."""
        return _with_year(self.table.read())

    def files(self) -> dict[Year, dict[str, int]]:
        """Return the size in bytes of each active file, grouped by year."""
        by_year = defaultdict(dict)
        for file, size in self.table.files().items():
            year_match = re.search(r"/year=(\d+)/", file)
            by_year[year_match and int(year_match[1])][file] = size
        return dict(by_year)

    def compact(
        self,
        target_bytes: int = TARGET_FILE_BYTES,
        years: Collection[Year] | None = None,
    ) -> list[Year]:
        """Compact the given years (all by default) into files of roughly ``target_bytes``.

        Returns the years that were rewritten. Years that already have few enough files are skipped.
        """
        files_by_year, target_counts = self.files(), {}
        for year, file_sizes in files_by_year.items():
            num_files = math.ceil(sum(file_sizes.values()) / target_bytes)
            is_compacted = all(
                f"/target={target_bytes}/" in file for file in file_sizes
            )
            if (
                num_files < len(file_sizes)
                and not is_compacted
                and (years is None or year in years)
            ):
                target_counts[year] = num_files
        if target_counts:
            rows = union_all(
                self._merged(files_by_year.pop(year), num_files)
                for year, num_files in target_counts.items()
            )
            compacted = _with_year(rows).withColumn("target", lit(target_bytes))
            retained_files = {
                file: size
                for file_sizes in files_by_year.values()
                for file, size in file_sizes.items()
            }
            self.table.replace(
                compacted,
                self.table.last_version() + 1,
                retained_files,
                ("year", "target"),
            )
        return list(target_counts)

    def _merged(self, files: Collection[str], num_partitions: int) -> DataFrame:
        """Read files into ``num_partitions`` partitions, shuffling only if the scan has fewer."""
        paths = (f"{self.table.path}/{file}" for file in files)
        rows = self.table.spark.read.schema(self.table.schema).parquet(*paths)
        if num_partitions == 1 or num_partitions <= rows.rdd.getNumPartitions():
            return rows.coalesce(num_partitions)
        # Hash the source file and row index so that identical rows also spread across partitions.
        position_hash = F.hash("_metadata.file_path", "_metadata.row_index")
        with_partition_id = rows.withColumn(
            "file", pmod(position_hash, lit(num_partitions))
        )
        return with_partition_id.repartitionById(num_partitions, col("file")).drop(
            "file"
        )


def _with_year(fact: DataFrame) -> DataFrame:
    return fact.withColumn("year", expr("int(date_key div 10000)"))
