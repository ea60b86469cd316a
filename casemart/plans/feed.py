"""Change feed helpers. Each record is either a full version of a case or a withdrawal."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor

from casemart.functions.dates import seconds_between
from casemart.model import VERSION_ORDER
from casemart.operators.versions import latest


def get_case_versions(feed: DataFrame) -> DataFrame:
    """Return the records that have a case ID, defaulting a null ``withdrawn`` to false."""
    records = feed.filter("case_id IS NOT NULL")
    return records.withColumn("withdrawn", expr("withdrawn IS TRUE"))


def exclude_withdrawn(records: DataFrame) -> DataFrame:
    """Filter out withdrawal records."""
    return records.filter("withdrawn IS NOT TRUE")


def get_current_cases(feed: DataFrame) -> DataFrame:
    """Return the latest version of each case, excluding cases that are currently withdrawn."""
    return exclude_withdrawn(
        latest(get_case_versions(feed), ["case_id"], VERSION_ORDER)
    )


def split_into_batches(feed: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a backlog into batches that cover equal intervals of arrival time."""
    arrival_seconds = seconds_between(
        expr("TIMESTAMP_NTZ '1970-01-01'"), col("received_at")
    )
    start, end = feed.agg(F.min(arrival_seconds), F.max(arrival_seconds)).first()
    if start is None:
        return []
    batch_index = floor((arrival_seconds - start) * num_batches / (end - start + 1))
    return [feed.filter(batch_index == i) for i in range(num_batches)]
