import pytest

from casemart.model import AREA
from casemart.operators.reshaping import create_literal_df
from casemart.operators.versions import prune_by_batch_keys
from casemart.plans.feed import split_into_batches
from casemart.plans.incremental import DimensionStore, FactStore, MonthlyReport
from casemart.plans.refreshing import IncrementalStar
from casemart.plans.reports import union_reports
from casemart.plans.sql_reports import REPORT_SQL_BY_NAME
from casemart.queries import changes
from casemart.session import BROADCAST_BYTES, MIN_TASK_ROWS
from casemart.sources import releases, versioned
from casemart.sources.tables import read_feed, read_incidents
from tests.comparing import assert_matches_sql, assert_rows_equal, collect_rows
from tests.samples import create_feed_df, create_incidents_df, record
from tests.stopping import Stopped, stop_at_write


@pytest.fixture
def muddled(spark, odd_dir):
    """Return the feed batches out of order, with one batch duplicated."""
    first, second, third = split_into_batches(read_feed(spark, odd_dir), 3)
    return [third, first, second, first]


def test_batches_are_non_empty_and_preserve_record_count(spark, odd_dir):
    feed_df = read_feed(spark, odd_dir)
    batch_sizes = [batch_df.count() for batch_df in split_into_batches(feed_df, 3)]
    assert sum(batch_sizes) == feed_df.count() and min(batch_sizes) > 0


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES.default, 0])
def test_fact_upsert_is_independent_of_batch_order(
    spark, odd_dir, muddled, tmp_path, set_conf, broadcast_bytes
):
    set_conf(BROADCAST_BYTES.name, broadcast_bytes)
    set_conf(MIN_TASK_ROWS.name, 10)
    store = FactStore(spark, str(tmp_path))
    store.load(read_incidents(spark, odd_dir))

    for batch_index, batch_df in enumerate(muddled):
        store.merge(batch_df)
        if batch_index == 1:
            store.table.compact()

    assert_matches_sql(store.read(), changes.FACT_UPSERT_SQL, odd_dir)


def test_only_newer_version_restores_withdrawn_case(spark, tmp_path):
    store = FactStore(spark, str(tmp_path))
    store.load(create_incidents_df(spark, [{"case_id": 1}, {"case_id": 1}, {}]))

    store.merge(
        create_feed_df(
            spark, [record(10, 1, day=5, withdrawn=True), record(11, None, day=5)]
        )
    )
    store.table.compact()
    store.merge(create_feed_df(spark, [record(12, 1, day=4)]))
    assert_rows_equal(store.read().select("case_id", "record_id"), [(None, None)])

    store.merge(create_feed_df(spark, [record(13, 1, day=5)]))
    assert_rows_equal(
        store.read().select("case_id", "record_id"), [(None, None), (1, 13)]
    )


def test_interrupted_merge_leaves_fact_unchanged(spark, tmp_path):
    store = FactStore(spark, str(tmp_path))
    batch_df = create_feed_df(spark, [record(10, 1, day=5)])
    store.load(create_incidents_df(spark, [{"case_id": 1}]))

    with stop_at_write(versioned, ".changes"), pytest.raises(Stopped):
        store.merge(batch_df)
    assert_rows_equal(store.read().select("record_id"), [(None,)])

    FactStore(spark, str(tmp_path)).merge(batch_df)
    assert_rows_equal(store.read().select("record_id"), [(10,)])


def test_dimension_merge_is_append_only(spark, odd_dir, muddled, tmp_path):
    store = DimensionStore(spark, str(tmp_path))
    store.load(read_incidents(spark, odd_dir))
    file_listings = [set(tmp_path.rglob("*.parquet"))]

    for batch_df in muddled:
        store.merge(batch_df)
        file_listings.append(set(tmp_path.rglob("*.parquet")))

    assert file_listings[0] < file_listings[-2] == file_listings[-1]
    assert_matches_sql(store.read_all(), changes.DIMENSION_MERGE_SQL, odd_dir)


def test_dimension_row_origin_is_relative_to_initial_extract(spark, tmp_path):
    store = DimensionStore(spark, str(tmp_path))
    store.load(create_incidents_df(spark, [{"area_code": 1, "area": "North"}, {}]))

    for code, label in [
        (1, "Upper North"),
        (2, "South"),
        (2, "Lower South"),
        (None, "Sea"),
    ]:
        store.merge(
            create_feed_df(spark, [record(1, 1, day=1, area_code=code, area=label)])
        )

    assert_rows_equal(
        store.read(AREA).filter("origin <> 'kept'").select("area", "origin"),
        [
            ("Upper North", "new_label"),
            ("South", "new_code"),
            ("Lower South", "new_code"),
            ("Sea", "new_label"),
        ],
    )


@pytest.mark.parametrize(
    "afterwards", [(2, 1, 3), (1, 2, 3)], ids=["same next", "another next"]
)
def test_refresh_interrupted_between_writes_does_not_double_count(
    spark, odd_dir, muddled, tmp_path, afterwards
):
    report = MonthlyReport(read_incidents(spark, odd_dir), str(tmp_path))
    report.refresh(muddled[0])
    rows_before = collect_rows(report.read())

    with stop_at_write(versioned, ".full"), pytest.raises(Stopped):
        report.refresh(muddled[2])
    assert report.ledger.table.last_version() > report.table.last_version()
    assert_rows_equal(report.read(), rows_before)

    for batch_index in afterwards:
        report.refresh(muddled[batch_index])
    assert_matches_sql(report.read(), changes.MONTHLY_REPORT_REFRESH_SQL, odd_dir)


def test_star_refresh_is_atomic_across_failures_and_replays(
    spark, odd_dir, muddled, tmp_path
):
    IncrementalStar(spark, str(tmp_path)).load(read_incidents(spark, odd_dir))
    star = IncrementalStar(spark, str(tmp_path))
    initial_tables = star.read()

    with stop_at_write(releases, "top10_crimes"), pytest.raises(Stopped):
        star.refresh(muddled[2])
    tables_after_failure = star.read()
    for name in ("fact_cases", "dim_crime", "cases_per_year"):
        assert_rows_equal(
            tables_after_failure[name], collect_rows(initial_tables[name])
        )

    for batch_df in muddled:
        star.refresh(batch_df)
    final_tables = star.read()
    assert len(final_tables) == 13 and len(star.releases.history()) == 4
    reports_df = union_reports(
        {name: final_tables[name] for name in REPORT_SQL_BY_NAME}
    )
    assert_matches_sql(reports_df, changes.STAR_REFRESH_SQL, odd_dir)
    fact_sql = f"SELECT * EXCLUDE (record_id) FROM ({changes.FACT_UPSERT_SQL})"
    assert_matches_sql(final_tables["fact_cases"], fact_sql, odd_dir)
    orphan_date_keys_df = (
        final_tables["fact_cases"]
        .select("date_key")
        .subtract(final_tables["dim_date"].select("date_key"))
    )
    assert orphan_date_keys_df.isEmpty()


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES.default, 0])
def test_star_refresh_updates_counts_for_duplicate_but_not_null_case_ids(
    spark, set_conf, tmp_path, broadcast_bytes
):
    set_conf(BROADCAST_BYTES.name, broadcast_bytes)
    theft = {"crime_code": 1, "crime_description": "Theft"}
    fraud = {"crime_code": 2, "crime_description": "Fraud"}
    thefts = [{"case_id": case_id, **theft} for case_id in (1, 1, None, None)]
    star = IncrementalStar(spark, str(tmp_path))
    star.load(create_incidents_df(spark, [{}, *thefts, *[{"case_id": 2, **fraud}] * 2]))

    star.refresh(create_feed_df(spark, []))
    withdrawals = [
        record(n, case_id, day=1, withdrawn=True)
        for n, case_id in enumerate((2, 3, None))
    ]
    star.refresh(
        create_feed_df(
            spark, [*withdrawals, record(3, 1, day=1, case_status_code="A", **theft)]
        )
    )

    tables = star.read()
    assert len(star.releases.history()) == 2
    assert_rows_equal(tables["top10_crimes"], [("Theft", 3), (None, 1)])
    assert_rows_equal(tables["fact_cases"].select("case_id"), [(1,), *[(None,)] * 3])


@pytest.mark.parametrize(
    ("keys", "wanted", "kept"),
    [
        (["a"], [(1, 1), (1, 1)], [(1, 1), (1, None)]),
        (["a"], [(None, 1), (2, 1)], [(None, 1), (2, 2)]),
        (["a", "b"], [(1, None)], [(1, None)]),
        (["a"], [], []),
    ],
)
def test_prune_by_batch_keys_is_null_safe(spark, keys, wanted, kept):
    stored_df = create_literal_df(
        spark, [(1, 1), (1, None), (None, 1), (2, 2)], "a long, b long"
    )
    assert_rows_equal(
        prune_by_batch_keys(
            stored_df, create_literal_df(spark, wanted, "a long, b long"), keys
        ),
        kept,
    )
