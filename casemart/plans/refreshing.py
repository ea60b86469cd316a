"""Incremental refresh that keeps the eight tables and five reports in sync with the change feed."""

from collections.abc import Collection
from dataclasses import replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, spark_partition_id

from casemart.model import FACT_TABLE, STAR_TABLES
from casemart.operators.counting import count_sets, sum_by
from casemart.operators.joins import lookup
from casemart.operators.reshaping import union_all
from casemart.operators.versions import prune_by_batch_keys
from casemart.plans.feed import exclude_withdrawn
from casemart.plans.incremental import FactStore
from casemart.plans.reports import REPORT_GRAINS, build_standard_reports
from casemart.plans.sql_reports import REPORT_SQL_BY_NAME
from casemart.plans.star import Star, precompute_star
from casemart.sources.releases import ReleaseStore
from casemart.sources.sinks import coalesce_if_small
from casemart.workspace import short_lived_workspace, stage

_DIMENSIONS = tuple(name for name in STAR_TABLES if name != FACT_TABLE)
# Reports re-aggregate their counts, so a grain covered by a finer one needs no summary table.
_FINEST_GRAINS = {
    grain: max((other for other in REPORT_GRAINS if set(grain) <= set(other)), key=len)
    for grain in REPORT_GRAINS
}
_SUMMARY_TABLES = {
    grain: f"count_by_{'_'.join(grain)}" for grain in _FINEST_GRAINS.values()
}
_BY_TASK = ("task",)


class IncrementalStar:
    """A star schema that is refreshed incrementally from the change feed.

    The fact table is versioned, and the smaller tables are stored in a release named after that
    version. Readers see the fact table as of the current release, so switching releases publishes
    a batch atomically. Each release also holds summary tables of fact counts by code. A batch only
    adjusts the counts of the cases it changes, and the reports are built from those summaries
    without rescanning the fact table.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.fact = FactStore(spark, f"{path}/{FACT_TABLE}")
        self.releases = ReleaseStore(
            spark, path, (*_DIMENSIONS, *REPORT_SQL_BY_NAME, *_SUMMARY_TABLES.values())
        )

    def load(self, incidents: DataFrame) -> None:
        """Run the initial load from an extract. Fails if a release has already been published."""
        if self.releases.history():
            raise FileExistsError(
                f"A star is already published under {self.releases.path}"
            )
        with short_lived_workspace(self.spark):
            # Reuse the summary scan to tell the fact load how many rows each task would sort.
            with_partition_id = incidents.withColumn("task", spark_partition_id())
            star = precompute_star(with_partition_id, (*_SUMMARY_TABLES, _BY_TASK))
            self.fact.load(incidents, star.summaries[_BY_TASK])
            self._publish(star, self.fact.table.last_version())

    def refresh(self, batch: DataFrame) -> None:
        """Apply a change batch. A no-op if nothing is new, and safe to retry if interrupted."""
        release = self.releases.current()
        stored = self.releases.read(release, (*_DIMENSIONS, *_SUMMARY_TABLES.values()))
        version = _parse_release_version(release)
        with short_lived_workspace(self.spark):
            changes = stage(self.fact.changes(batch, version))
            batch_dims = precompute_star(exclude_withdrawn(batch)).dimensions
            new_members = (
                batch_dims[name].subtract(stored[name]) for name in _DIMENSIONS
            )
            if changes.isEmpty() and union_all(new_members).isEmpty():
                return
            case_ids = changes.select("case_id")
            pruned = prune_by_batch_keys(self.fact.read(version), case_ids, ["case_id"])
            removed = lookup(pruned, case_ids, ["case_id"], "semi").withColumn(
                "step", lit(-1)
            )
            added = exclude_withdrawn(changes).withColumn("step", lit(1))
            grouping_sets = [(*grain, "step") for grain in _SUMMARY_TABLES]
            change_counts = count_sets(union_all([removed, added]), grouping_sets)
            summaries = {}
            for grain, name in _SUMMARY_TABLES.items():
                deltas = change_counts[(*grain, "step")].selectExpr(
                    *grain, "n * step AS n"
                )
                summaries[grain] = sum_by(
                    union_all([stored[name], deltas]), *grain
                ).filter("n > 0")
            dimensions = {
                name: stored[name].union(batch_dims[name]).distinct()
                for name in _DIMENSIONS
            }
            self.fact.table.upsert(changes, version + 1)
            self._publish(Star(None, dimensions, summaries), version + 1)

    def read(
        self, names: Collection[str] = (*STAR_TABLES, *REPORT_SQL_BY_NAME)
    ) -> dict[str, DataFrame]:
        """Read a consistent snapshot of the named tables and reports (all 13 by default).

        Opening the fact table requires a scan of its changes, so only request it when needed.
        """
        release = self.releases.current()
        tables = self.releases.read(
            release, [name for name in names if name != FACT_TABLE]
        )
        if FACT_TABLE in names:
            tables[FACT_TABLE] = self.fact.read(_parse_release_version(release)).drop(
                "record_id"
            )
        return {name: tables[name] for name in names}

    def _publish(self, star: Star, version: int) -> None:
        # A unique suffix prevents this attempt from reusing tables left by an interrupted one.
        release = f"{version}-{uuid4().hex[:12]}"
        coalesced_dims = {
            name: coalesce_if_small(df) for name, df in star.dimensions.items()
        }
        star = replace(star, dimensions=coalesced_dims)
        dimensions = {name: star.sorted_dimension(name) for name in _DIMENSIONS}
        summaries = {
            name: star.summaries[grain] for grain, name in _SUMMARY_TABLES.items()
        }
        self.releases.write(release, {**dimensions, **summaries})
        # Build the reports from the tables just written to avoid recomputing the merges.
        dimensions = self.releases.read(release, _DIMENSIONS)
        counts = self.releases.read(release, _SUMMARY_TABLES.values())
        summaries = {
            grain: counts[_SUMMARY_TABLES[finest_grain]].select(*grain, "n")
            for grain, finest_grain in _FINEST_GRAINS.items()
        }
        self.releases.write(
            release, build_standard_reports(Star(star.fact, dimensions, summaries))
        )
        self.releases.switch_to(release)


def _parse_release_version(release: str) -> int:
    return int(release.partition("-")[0])
