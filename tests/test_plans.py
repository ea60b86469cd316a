"""Tests that inspect query plans and data files to verify what each job reads."""

import re

import pyarrow.parquet as pq
import pytest

from casemart.cli import discover_queries
from casemart.plans.incremental import FactStore, MonthlyReport
from casemart.plans.integrity import validate
from casemart.plans.refreshing import IncrementalStar
from casemart.plans.sql_reports import REPORT_SQL_BY_NAME
from casemart.session import BROADCAST_BYTES, MAX_TASK_ROWS, SMALL_TABLE_BYTES
from casemart.sources.releases import ReleaseStore
from casemart.sources.tables import table_path
from tests.comparing import assert_rows_equal, get_query_plan
from tests.measuring import started_jobs, write_plans, written_frames
from tests.samples import create_feed_df, create_incidents_df, record


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("sql_cases_per_year", 1),
        ("near_repeats", 1),
        ("sql_reports", 0),
        ("incident_series", 0),
    ],
)
def test_extract_scan_count_in_final_plan(spark, small_dir, name, scans):
    plan = get_query_plan(discover_queries()[name](spark, small_dir))
    assert plan.count(table_path(small_dir, "incidents")) == scans


def test_deduplication_sorts_only_duplicate_cases(spark, small_dir):
    plan = get_query_plan(discover_queries()["fact_one_per_case"](spark, small_dir))
    assert re.search(
        "Union.*LeftAnti.*SortAggregate.*LeftSemi", plan.partition("\n\n")[0], re.DOTALL
    )


def test_single_case_batch_reads_and_rewrites_only_affected_file(spark, tmp_path):
    store = FactStore(spark, str(tmp_path))
    batch_df = create_feed_df(spark, [record(1, 250, day=1)])
    extract_df = create_incidents_df(
        spark, [{"case_id": case_id} for case_id in range(400)]
    )
    store.load(extract_df.repartitionByRange(4, "case_id"))
    files_before = store.table.files()

    pushed_filters = re.findall(
        r"PushedFilters: .*", get_query_plan(store.changes(batch_df, 0))
    )
    assert any(
        "IsNotNull(record_id)" in line and "EqualTo(case_id,250)" in line
        for line in pushed_filters
    )

    store.merge(batch_df)
    store.table.compact()
    store.merge(create_feed_df(spark, [record(2, 900, day=1)]))
    assert (len(files_before), len(files_before.keys() - store.table.files())) == (4, 1)
    assert_rows_equal(
        store.read().selectExpr("count(DISTINCT case_id)", "count(*)"), [(401, 401)]
    )
    assert f"{tmp_path}/0000000000.full" not in store.table.superseded_folders()


def test_refresh_does_not_rescan_extract(spark, tmp_path):
    extract_df = create_incidents_df(
        spark, [{"case_id": n, "date_occured": "2022-03"} for n in (1, 1, 2)]
    )
    MonthlyReport(extract_df, str(tmp_path)).load()

    report = MonthlyReport(extract_df.limit(0), str(tmp_path))
    report.refresh(create_feed_df(spark, [record(1, 1, day=1, withdrawn=True)]))

    assert_rows_equal(report.read(), [(2022, 3, 3, 2, 0, 1)])


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES.default, 0])
def test_validation_sorts_only_potential_duplicates(
    spark, set_conf, tmp_path, broadcast_bytes
):
    set_conf(BROADCAST_BYTES.name, broadcast_bytes)
    codes = {"area_code": 1, "crime_code": 1, "premis_code": 1, "case_status_code": "A"}
    valid_fields = {**codes, "date_occured": "2022", "latitude": 1.0, "longitude": 1.0}
    extract_df = create_incidents_df(
        spark, [{**valid_fields, "case_id": case_id} for case_id in (1, 2, 2, None)]
    )

    with write_plans() as plans:
        result = validate(extract_df, str(tmp_path))

    plan_above_union = plans[0].partition("Union")[0]
    assert len(plans) == 1 and "Sort" not in plan_above_union
    assert_rows_equal(result.accepted.select("case_id"), [(1,)])
    expected_failures = [(None, ["no_case_id"]), *[(2, ["repeated_case_id"])] * 2]
    assert_rows_equal(
        result.quarantined.select("case_id", "failed_rules"), expected_failures
    )


def test_fact_load_splits_large_partitions_before_sorting(spark, set_conf, tmp_path):
    set_conf(MAX_TASK_ROWS.name, 100)
    set_conf(BROADCAST_BYTES.name, 0)
    rows = [([None, 7, 1000 + i][i % 3], i) for i in range(900)]
    extract_df = create_incidents_df(
        spark, [{"case_id": key, "victim_age": age} for key, age in rows]
    )
    store = FactStore(spark, str(tmp_path))

    store.load(extract_df.coalesce(1))
    store.merge(create_feed_df(spark, [record(1, 7, day=1)]))

    assert (
        max(pq.read_metadata(tmp_path / file).num_rows for file in store.table.files())
        <= 120
    )
    expected = [(7, None), *(row for row in rows if row[0] != 7)]
    assert_rows_equal(store.read().select("case_id", "victim_age"), expected)


@pytest.mark.parametrize("small_bytes", [SMALL_TABLE_BYTES.default, 0])
def test_star_refresh_builds_reports_from_release_and_range_partitions_only_large_dimensions(
    spark, set_conf, tmp_path, small_bytes
):
    set_conf(SMALL_TABLE_BYTES.name, small_bytes)
    theft = {"crime_code": 1, "crime_description": "Theft"}
    empty_label_record = record(1, 1, day=1, crime_code=1, crime_description="")
    null_case_record = record(2, None, day=1, crime_code=2)
    star = IncrementalStar(spark, str(tmp_path / "live star"))
    star.load(
        create_incidents_df(
            spark, [{}, *({"case_id": n, **theft} for n in (1, 1, 2, 2, None))]
        )
    )

    with written_frames() as written_dfs:
        star.refresh(
            create_feed_df(
                spark, [empty_label_record, empty_label_record, null_case_record]
            )
        )

    input_files = [
        file for name in REPORT_SQL_BY_NAME for file in written_dfs[name].inputFiles()
    ]
    assert input_files and all(star.releases.current() in file for file in input_files)
    assert ("rangepartitioning" in get_query_plan(written_dfs["dim_crime"])) == (
        small_bytes == 0
    )
    with started_jobs(spark) as jobs:
        star.read(REPORT_SQL_BY_NAME)
    assert not jobs
    tables = star.read()
    expected_crimes = [(None, None), (1, ""), (1, "Theft"), (2, None)]
    assert_rows_equal(tables["dim_crime"], expected_crimes, ordered=True)
    assert_rows_equal(
        tables["top10_crimes"], [("", 4), ("Theft", 4), (None, 1)], ordered=True
    )


def test_star_load_scans_extract_twice_and_bounds_sort_size(spark, set_conf, tmp_path):
    set_conf(MAX_TASK_ROWS.name, 100)
    extract_df = create_incidents_df(
        spark, [{"case_id": case_id} for case_id in range(900)]
    ).coalesce(1)
    star = IncrementalStar(spark, str(tmp_path))
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    star.load(extract_df)
    set_conf(MAX_TASK_ROWS.name, MAX_TASK_ROWS.default)
    IncrementalStar(spark, str(tmp_path / "other")).load(
        extract_df.mapInArrow(count_rows, extract_df.schema)
    )

    files = [tmp_path / "fact_cases" / file for file in star.fact.table.files()]
    assert max(pq.read_metadata(file).num_rows for file in files) <= 120
    assert rows_read.value == 2 * 900


def test_release_read_starts_no_job_and_tolerates_missing_schema_metadata(
    spark, tmp_path
):
    releases = ReleaseStore(spark, str(tmp_path), ("numbers",))
    df = spark.range(2)
    releases.write("noted", {"numbers": df})
    df.write.parquet(str(tmp_path / "releases/plain/numbers"))

    with started_jobs(spark) as jobs:
        with_metadata_df = releases.read("noted")["numbers"]

    assert (
        not jobs and with_metadata_df.schema == releases.read("plain")["numbers"].schema
    )
    assert_rows_equal(with_metadata_df, [(0,), (1,)])
