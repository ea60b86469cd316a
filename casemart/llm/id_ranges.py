"""Range partitioning of a corpus by ``doc_id``, balanced by text size."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from casemart.operators.counting import total
from casemart.operators.joins import MeasuredTable

MAX_RANGES = 200_000
_SAMPLES_PER_RANGE = 8
_ROW_OVERHEAD_BYTES = 32


class IdRanges:
    """ID ranges of about ``range_bytes`` each, numbered from 0 and independent of input partitioning.

    Documents are sampled by ID hash with probability proportional to size, and every eighth sample
    becomes a range boundary. Ranges are widened if there would be more than about ``MAX_RANGES``,
    which limits both the task count and the number of samples collected to the driver.
    """

    def __init__(self, texts: DataFrame, range_bytes: int) -> None:
        sizes = texts.selectExpr(
            "doc_id", f"octet_length(text) + {_ROW_OVERHEAD_BYTES} AS marks"
        )
        sample_interval = range_bytes // _SAMPLES_PER_RANGE + 1
        samples = MeasuredTable(
            _downsample_marks(sizes, sample_interval), marks=total("marks")
        )
        oversampling_ratio = samples.metrics["marks"] // (
            _SAMPLES_PER_RANGE * MAX_RANGES
        )
        samples = _downsample_marks(samples.frame, oversampling_ratio + 1).toArrow()
        sampled_ids = np.sort(
            np.repeat(samples["doc_id"].to_numpy(), samples["marks"].to_numpy())
        )
        self._starts = np.unique(sampled_ids[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE])

    def of(self, doc_ids: np.ndarray) -> np.ndarray:
        """Return the range index of each document."""
        return np.searchsorted(self._starts, doc_ids, side="right").astype(np.int32)

    def in_order(self, df: DataFrame, *tiebreakers: str) -> DataFrame:
        """Repartition into one partition per ``range`` value, each sorted by ``doc_id``."""
        partitioned_df = df.repartitionById(len(self._starts) + 1, col("range"))
        return partitioned_df.sortWithinPartitions("doc_id", *tiebreakers)

    def with_totals_before(self, df: DataFrame, amount_sql: str) -> DataFrame:
        """Add a ``before`` column with the sum of ``amount_sql`` over all preceding ranges."""
        totals = (
            df.groupBy("range").agg(F.sum(expr(amount_sql)).alias("total")).toArrow()
        )
        shifted_totals = np.zeros(len(self._starts) + 2, np.int64)
        shifted_totals[totals["range"].to_numpy() + 1] = totals["total"].to_numpy()
        prefix_sums = {
            "range": np.arange(len(shifted_totals), dtype=np.int32),
            "before": np.cumsum(shifted_totals),
        }
        return df.join(
            broadcast(df.sparkSession.createDataFrame(pa.table(prefix_sums))), "range"
        )


def _downsample_marks(df: DataFrame, factor: int) -> DataFrame:
    """Downsample the counts in ``marks`` by ``factor``, rounding up or down by ``doc_id`` hash."""
    downsampled_sql = (
        f"(pmod(xxhash64(doc_id, {factor}), {factor}) + marks) div {factor} AS marks"
    )
    return df.selectExpr("doc_id", downsampled_sql).filter("marks > 0")
