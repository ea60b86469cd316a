"""Tests for validity periods, arrival lag and point-in-time state on hand-written feed records."""

from datetime import date, datetime

from casemart.plans import history
from casemart.streaming.feed import FeedArchive
from tests.comparing import assert_rows_equal
from tests.samples import create_feed_df, create_incidents_df, record


def january(day: int) -> datetime:
    return datetime(2025, 1, day)


def test_durations_ignore_session_daylight_saving_time(spark, set_conf, tmp_path):
    in_dst_gap = datetime(2025, 3, 9, 2, 30)
    after_dst_gap = datetime(2025, 3, 9, 4, 30)
    set_conf("spark.sql.session.timeZone", "America/Los_Angeles")
    feed_df = create_feed_df(
        spark,
        [
            {
                **record(1, 1, day=1),
                "changed_at": in_dst_gap,
                "received_at": after_dst_gap,
            },
            {
                **record(2, 1, day=1, withdrawn=True),
                "changed_at": after_dst_gap,
                "received_at": after_dst_gap,
            },
        ],
    )

    lags_df = FeedArchive(spark, str(tmp_path)).transform(feed_df).select("lag_seconds")
    assert_rows_equal(lags_df, [(7200,), (0,)])
    assert_rows_equal(
        history.status_transitions(feed_df), [(False, None, True, None, 1, 2.0)]
    )


def test_status_periods_keep_timestamp_ties_and_deduplicate_replays(spark):
    records = [
        record(4, 1, day=3, case_status_code="A"),
        record(1, 1, day=1, case_status_code="A"),
        record(2, 1, day=2, case_status_code="A"),
        record(3, 1, day=3, case_status_code="A", withdrawn=True),
        record(5, None, day=4),
    ]
    assert_rows_equal(
        history.build_status_periods(create_feed_df(spark, records * 2)),
        [
            (1, 1, False, "A", january(1), january(3), 2),
            (1, 2, True, None, january(3), january(3), 1),
            (1, 3, False, "A", january(3), None, 1),
        ],
    )


def test_reverted_label_starts_new_version(spark):
    labels = [(1, "Old"), (2, "Slip"), (2, "Old"), (5, "New"), (6, None), (9, "Old")]
    records = [
        record(record_id, 1, day, area_code=7, area=label)
        for record_id, (day, label) in enumerate(labels)
    ]
    assert_rows_equal(
        history.build_label_history(create_feed_df(spark, records)),
        [
            ("area", "7", 1, "Old", date(2025, 1, 1), date(2025, 1, 5)),
            ("area", "7", 2, "New", date(2025, 1, 5), date(2025, 1, 9)),
            ("area", "7", 3, "Old", date(2025, 1, 9), None),
        ],
    )


def test_month_end_snapshot_excludes_records_received_later(spark):
    incidents_df = create_incidents_df(
        spark, [{"case_id": n, "case_status_code": "A"} for n in (1, 1, 2)]
    )
    records = [
        record(1, 1, day=9, case_status_code="B"),
        {
            **record(2, 1, day=2, case_status_code="overtaken"),
            "received_at": datetime(2025, 3, 1),
        },
        {
            **record(3, 2, day=2, withdrawn=True),
            "received_at": datetime(2025, 3, 31, 23, 59),
        },
    ]
    assert_rows_equal(
        history.status_at_month_ends(incidents_df, create_feed_df(spark, records)),
        [
            (date(2025, 1, 31), "A", 1),
            (date(2025, 1, 31), "B", 1),
            (date(2025, 3, 31), "B", 1),
        ],
    )
