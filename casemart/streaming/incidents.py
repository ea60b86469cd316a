"""Streaming jobs for incident rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, date_sub, explode, isnotnull, when
from pyspark.sql.types import DateType, StructField, StructType

from casemart.model import CRIME, FACT_TABLE, INCIDENT_SCHEMA, build_schema
from casemart.operators.counting import count_by, ranked_top_k, sum_by
from casemart.operators.joins import join_on
from casemart.plans.publishing import get_table_folder
from casemart.plans.star import Star, build_star, precompute_star, with_date
from casemart.session import run_concurrently
from casemart.sources.sinks import (
    append_parquet,
    create_empty_dataframe,
    read_parquet_or_empty,
    write_parquet,
)
from casemart.streaming.job import BoundedAggregateJob, StreamJob

WINDOW_DAYS = 7


class StarLoad(StreamJob):
    """Appends rows to the fact table, and new dates and code-label pairs to the dimensions.

    Dimensions are written first, so readers never see a fact row without its dimension rows.
    """

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        incidents = with_date(batch_df).persist()
        try:
            star = precompute_star(incidents)
            run_concurrently(
                self.spark, lambda item: self._extend(*item), star.dimensions.items()
            )
            write_parquet(star.fact, f"{self._folder(FACT_TABLE)}/batch={batch_id}")
        finally:
            incidents.unpersist()

    def read(self) -> Star:
        templates = build_star(
            create_empty_dataframe(self.spark, INCIDENT_SCHEMA)
        ).tables
        return Star.of(
            {name: self._stored(name, template) for name, template in templates.items()}
        )

    def _extend(self, name: str, dim_df: DataFrame) -> None:
        new_df = join_on(
            dim_df, self._stored(name, dim_df), dim_df.columns, "anti", null_safe=True
        )
        if not new_df.isEmpty():
            append_parquet(new_df, self._folder(name))

    def _stored(self, name: str, template: DataFrame) -> DataFrame:
        df = read_parquet_or_empty(
            template.sparkSession, self._folder(name), template.schema
        )
        return df.select(*template.columns)

    def _folder(self, name: str) -> str:
        return f"{self.output}/{get_table_folder(name)}"


class TopCrimes(BoundedAggregateJob):
    """Maintains a ranking of the ten most frequent offences.

    The state holds counts per code-label pair. Labels are reapplied after each batch, so a
    late-arriving label also applies to earlier rows with the same code, matching the batch report.
    """

    schema = (
        StructType().add("rank", "integer").add(CRIME.label, "string").add("n", "long")
    )
    output_mode = "complete"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        label = when(isnotnull(CRIME.code), col(CRIME.label)).alias(CRIME.label)
        return count_by(stream_df, CRIME.code, label)

    def present(self, agg_df: DataFrame) -> DataFrame:
        code_totals = agg_df.withColumn(
            "n", F.sum("n").over(Window.partitionBy(CRIME.code))
        )
        return ranked_top_k(sum_by(code_totals, CRIME.label), 10)


class AreaWindows(BoundedAggregateJob):
    """Maintains counts per area over seven-day windows that slide by one day.

    The state holds daily counts, so each row is aggregated once rather than seven times. Windows
    are summed from the daily counts after each batch. State and output size are both bounded by
    areas times dates, regardless of input volume.
    """

    schema = StructType(
        [
            StructField("window_start", DateType()),
            *build_schema("area_code", counts=("n", "n_with_weapon")),
        ]
    )
    output_mode = "complete"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        by_day = with_date(stream_df).groupBy("date", "area_code")
        return by_day.agg(
            count("*").alias("n"), count("weapon_code").alias("n_with_weapon")
        )

    def present(self, agg_df: DataFrame) -> DataFrame:
        window_starts = array(*(date_sub("date", days) for days in range(WINDOW_DAYS)))
        return (
            agg_df.filter("date IS NOT NULL")
            .withColumn("window_start", explode(window_starts))
            .groupBy("window_start", "area_code")
            .agg(F.sum("n").alias("n"), F.sum("n_with_weapon").alias("n_with_weapon"))
        )
