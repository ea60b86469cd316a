"""Test that restarted streaming jobs produce the same results as a single batch run."""

import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from casemart.queries import streaming as statements
from casemart.queries.shared_sql import PARSED_EXPORT, star_tables_sql
from casemart.sources import versioned
from casemart.sources.tables import read_incidents
from casemart.streaming.feed import (
    CaseState,
    CodeValidationJob,
    FeedArchive,
    MonthlyCounts,
)
from casemart.streaming.incidents import AreaWindows, StarLoad, TopCrimes
from casemart.streaming.inputs import replay_export, replay_table, read_export_stream
from casemart.streaming.job import ROCKSDB_STATE_STORE_CONF
from casemart.workspace import CHECKPOINT_DIR_KEY
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.samples import HEADER, SAMPLE_LINES, write_export
from tests.stopping import Stopped, stop_at_write


def run_with_restart(job, stream):
    """Fail after the second micro-batch is written but before Spark commits it, then restart."""
    original_store = job.store
    attempted_batch_ids = []

    def store_and_fail_once(batch_df, batch_id):
        original_store(batch_df, batch_id)
        attempted_batch_ids.append(batch_id)
        if attempted_batch_ids == [0, 1]:
            raise Stopped

    job.store = store_and_fail_once
    with pytest.raises(StreamingQueryException, match="Stopped"):
        job.catch_up(stream)
    job.catch_up(stream)
    assert attempted_batch_ids == [0, 1, 1, 2]


@pytest.mark.parametrize(
    ("job_type", "table", "statement"),
    [
        (TopCrimes, "incidents", "STREAM_TOP_TEN_CRIMES_SQL"),
        (AreaWindows, "incidents", "STREAM_AREA_WINDOWS_SQL"),
        (CaseState, "incident_feed", "STREAM_CASE_STATE_SQL"),
        (MonthlyCounts, "incident_feed", "STREAM_MONTHLY_COUNTS_SQL"),
    ],
)
def test_aggregation_jobs_recover_after_restart(
    spark, odd_dir, tmp_path, job_type, table, statement
):
    job = job_type(spark, str(tmp_path))

    run_with_restart(job, replay_table(spark, odd_dir, table, 3))

    assert_matches_sql(job.read(), getattr(statements, statement), odd_dir)
    assert all(spark.conf.get(key, None) is None for key in ROCKSDB_STATE_STORE_CONF)


def test_star_schema_load_recovers_after_restart(spark, odd_dir, tmp_path):
    job = StarLoad(spark, str(tmp_path))

    run_with_restart(job, replay_export(spark, odd_dir, 3))

    tables = job.read().tables
    tables["dim_date"] = tables["dim_date"].select("date_key")
    for name, statement in star_tables_sql(PARSED_EXPORT).items():
        assert_matches_sql(tables[name], statement, odd_dir)


def test_feed_archive_recovers_and_partitions_late_records(spark, odd_dir, tmp_path):
    job = FeedArchive(spark, str(tmp_path))

    run_with_restart(job, replay_table(spark, odd_dir, "incident_feed", 3))

    archive_df = job.read().drop("lag_seconds", "is_late")
    assert_matches_sql(archive_df, "SELECT DISTINCT * FROM incident_feed", odd_dir)
    for is_late, lags in {
        "false": [-1, 0, 60, 86_400],
        "true": [86_401, 40 * 86_400],
    }.items():
        partition_df = spark.read.parquet(
            str(tmp_path / "records" / f"is_late={is_late}")
        )
        assert_rows_equal(
            partition_df.select("lag_seconds").distinct(), [(lag,) for lag in lags]
        )


def test_code_validation_recovers_after_restart(spark, odd_dir, tmp_path):
    job = CodeValidationJob(read_incidents(spark, odd_dir), str(tmp_path))

    run_with_restart(job, replay_table(spark, odd_dir, "incident_feed", 3))

    assert_matches_sql(job.read(), statements.STREAM_CODE_CHECK_SQL, odd_dir)
    assert_rows_equal(
        job.read().select("finding").distinct(), [("unknown_code",), ("unknown_label",)]
    )


def test_monthly_counts_recover_from_failure_between_writes(spark, odd_dir, tmp_path):
    job = MonthlyCounts(spark, str(tmp_path))
    stream = replay_table(spark, odd_dir, "incident_feed", 3)

    expected_failure = pytest.raises(StreamingQueryException, match="Stopped")
    with stop_at_write(versioned, "1.full"), expected_failure:
        job.catch_up(stream)
    job.catch_up(stream)

    assert_matches_sql(job.read(), statements.STREAM_MONTHLY_COUNTS_SQL, odd_dir)


def test_micro_batches_leave_no_intermediate_tables(spark, odd_dir, tmp_path):
    stream = replay_table(spark, odd_dir, "incident_feed", 2)
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    paths_before = {*checkpoint_dir.glob("*"), *checkpoint_dir.glob("*/*")}

    MonthlyCounts(spark, str(tmp_path / "out")).catch_up(stream)

    assert {*checkpoint_dir.glob("*"), *checkpoint_dir.glob("*/*")} == paths_before


def test_late_arriving_label_counts_earlier_rows_with_same_code(spark, tmp_path):
    job = TopCrimes(spark, str(tmp_path / "out"))
    input_dir = tmp_path / "inbox"

    write_export(input_dir / "a.csv", SAMPLE_LINES[:2])
    job.catch_up(read_export_stream(spark, str(input_dir)))
    assert_rows_equal(job.read(), [(1, "THEFT", 2)])

    write_export(input_dir / "b.csv", [SAMPLE_LINES[0].replace("THEFT", "LARCENY")])
    job.catch_up(read_export_stream(spark, str(input_dir)))
    assert_rows_equal(job.read(), [(1, "LARCENY", 3), (2, "THEFT", 3)])


def test_stream_validates_every_file_header(spark, tmp_path):
    job = TopCrimes(spark, str(tmp_path / "out"))
    input_dir = tmp_path / "inbox"
    columns = HEADER.split(";")
    write_export(
        input_dir / "quoted.csv",
        SAMPLE_LINES[:1],
        ";".join(f'"{name}"' for name in columns),
    )
    job.catch_up(read_export_stream(spark, str(input_dir)))

    write_export(input_dir / "odd.csv", SAMPLE_LINES[:1], ";".join(sorted(columns)))
    with pytest.raises(StreamingQueryException, match="The header of odd.csv"):
        job.catch_up(read_export_stream(spark, str(input_dir)))
    assert_rows_equal(job.read(), [(1, "THEFT", 1)])


def test_session_shuffle_partitions_take_precedence(spark, tmp_path, set_conf):
    set_conf("spark.sql.shuffle.partitions", 3)
    assert TopCrimes(spark, str(tmp_path)).settings() == {
        "spark.sql.shuffle.partitions": "3"
    }


def test_stream_reads_files_regardless_of_modification_time(spark, tmp_path):
    job = TopCrimes(spark, str(tmp_path / "out"))
    input_dir = tmp_path / "inbox"
    write_export(input_dir / "a.csv", SAMPLE_LINES[:1])
    job.catch_up(read_export_stream(spark, str(input_dir)))

    os.utime(write_export(input_dir / "b.csv", SAMPLE_LINES[:1]), (0, 0))
    job.catch_up(read_export_stream(spark, str(input_dir)))

    assert_rows_equal(job.read(), [(1, "THEFT", 2)])


def test_multi_file_table_is_replayed_in_place(spark, odd_dir, tmp_path):
    read_incidents(spark, odd_dir).repartition(6).write.parquet(
        str(tmp_path / "incidents.parquet")
    )
    job = TopCrimes(spark, str(tmp_path / "out"))

    query = job.start(replay_table(spark, str(tmp_path), "incidents", 3))
    query.awaitTermination()

    assert (
        str(tmp_path / "incidents.parquet") in query.lastProgress.sources[0].description
    )
    assert job.table.last_version() == 2
    assert_matches_sql(job.read(), statements.STREAM_TOP_TEN_CRIMES_SQL, odd_dir)
