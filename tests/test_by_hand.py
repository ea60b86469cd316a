"""Tests on small synthetic inputs, with expected results computed by hand rather than by SQL."""

from datetime import date

from casemart.plans import history, integrity, keys, patterns, spatial, trends
from tests.comparing import assert_rows_equal
from tests.samples import create_feed_df, create_incidents_df, record


def table(spark, columns, *rows):
    return create_incidents_df(spark, [dict(zip(columns.split(), row)) for row in rows])


def areas(spark):
    pairs = [
        (1, "North"),
        (1, "North"),
        (1, "north"),
        (2, None),
        (3, "b"),
        (3, "B"),
        (None, "Sea"),
    ]
    return table(spark, "area_code area", *pairs)


def test_code_drift(spark):
    incidents = table(spark, "area_code", [1], [1], [2], [None])
    records = [record(1, 1, 1, area_code=1), *[record(2, 2, 1, area_code=3)] * 2]
    feed = create_feed_df(
        spark, [*records, record(3, 3, 1, area_code=2, withdrawn=True)]
    )
    assert_rows_equal(
        history.code_drift(incidents, feed).filter("distance > 0"),
        [("area_code", 0.5, 1, 1)],
    )


def test_correction_audit(spark):
    incidents = table(
        spark, "case_id victim_age", (1, 30), (1, None), (2, 40), (3, 50), (4, 60)
    )
    records = [
        record(1, 1, 2, victim_age=30),
        record(2, 1, 1, victim_age=99),
        record(3, 2, 1),
    ]
    records += [record(4, 3, 1, victim_age=51), record(5, 4, 1, withdrawn=True)]
    audit = history.correction_audit(incidents, create_feed_df(spark, records))
    assert_rows_equal(audit.filter("same < 4"), [("victim_age", 1, 1, 1, 1)])


def test_reports_as_of_date(spark):
    label_changes = [
        (1, 1, "Old"),
        (10, 1, "Upper"),
        (11, 1, "Later"),
        (11, 3, "Later"),
    ]
    records = [
        record(n, n, day, area_code=c, area=a)
        for n, (day, c, a) in enumerate(label_changes)
    ]
    labels = history.build_label_history(create_feed_df(spark, records))
    report = history.build_reports_as_of(areas(spark), labels, date(2025, 1, 10))[
        "case_per_area_premis"
    ]
    assert_rows_equal(
        report, [(None, None, 2), ("B", None, 2), ("Upper", None, 3)], ordered=True
    )


def test_monthly_trend(spark):
    months = ["2021-12", "2021-12", "2022-01", "2022-12", "2022-12", "2022-12"]
    trend = trends.monthly_trend(
        table(spark, "area_code date_occured", *((1, m) for m in months))
    )
    empty_months = [(1, 2022, month, 0, 1, None, None) for month in range(2, 12)]
    first_months = [(1, 2021, 12, 2, 2, None, None), (1, 2022, 1, 1, 1, None, None)]
    assert_rows_equal(
        trend, [*first_months, *empty_months, (1, 2022, 12, 3, 4, 2, 0.5)]
    )


def test_daily_spikes(spark):
    days = (
        ["2022-01-01"] * 56
        + ["2022-01-29"] * 6
        + ["2022-01-30"] * 5
        + ["2022-01-31"] * 4
    )
    spikes = trends.detect_daily_spikes(
        table(spark, "area_code date_occured", *((1, day) for day in days))
    )
    expected = [(56, None, False), (6, 56, False), (5, 6, True), (4, 11, False)]
    assert_rows_equal(spikes.select("n", "n_prior", "is_spike"), expected)


def test_top_crimes_per_area(spark):
    rows = [
        (1, "2021", 7),
        (1, "2021", 8),
        (1, "2022", 7),
        *[(1, "2022", 8)] * 3,
        (1, "2024", 8),
    ]
    top = trends.top_crimes_per_area(
        table(spark, "area_code date_occured crime_code", *rows), k=1
    )
    expected = [
        (2021, 1, 7, 1, 0.5, None),
        (2022, 1, 8, 3, 0.75, 2),
        (2024, 1, 8, 1, 1.0, None),
    ]
    assert_rows_equal(top.drop("area_code"), expected)


def test_victim_ages(spark):
    ages = [[age] for age in (10, 20, 30, 40, 100, 0, 121, None)]
    summary = patterns.summarize_victim_ages(table(spark, "victim_age", *ages))
    assert_rows_equal(summary, [(None, None, 8, 5, 40.0, 20, 30, 40)])


def test_area_crime_lift(spark):
    incidents = table(
        spark, "area_code crime_code", (1, 7), (1, 7), (1, 8), (2, 8), (None, 8)
    )
    expected = [
        (1, 7, 2, 1.5, 4 / 3),
        (1, 8, 1, 1.5, 2 / 3),
        (2, 7, 0, 0.5, 0.0),
        (2, 8, 1, 0.5, 2.0),
    ]
    assert_rows_equal(patterns.area_crime_lift(incidents), expected)


def test_frequent_patterns(spark):
    rows = [(1, 7)] * 499 + [(1, 8)] + [(2, None)] * 500
    actual = patterns.find_frequent_patterns(
        table(spark, "area_code crime_code", *rows)
    )
    assert_rows_equal(actual, [(1, 7, None, None, None, 2, 499, 0.499, 2.0)])


def test_grid_counts(spark):
    rows = [
        (1.001, -0.001, 8),
        (1.001, -0.001, 7),
        (1.002, -0.001, None),
        (2, 3, None),
        (0, 0, 7),
    ]
    grid = spatial.grid_counts(table(spark, "latitude longitude crime_code", *rows))
    assert_rows_equal(grid, [(100, -1, 3, 2, 7, 1), (200, 300, 1, 1, None, 0)])


def test_deduplicate_cases(spark):
    rows = [
        (1, None, 5),
        (1, 9, 30),
        (1, 8, 40),
        (2, None, 3),
        (2, 4, None),
        (3, 1, 1),
        (None, 1, 1),
    ]
    fact = keys.deduplicate_cases(table(spark, "case_id area_code victim_age", *rows))
    expected = [(1, 8, 40, 3), (2, 4, None, 2), (3, 1, 1, 1)]
    assert_rows_equal(
        fact.select("case_id", "area_code", "victim_age", "n_rows"), expected
    )


def test_surrogate_keys(spark, tmp_path):
    tables = keys.write_surrogate_key_star(areas(spark), str(tmp_path))
    assert_rows_equal(
        tables["fact_cases"].select("area_key"), zip([2, 2, 3, 4, 6, 5, 1])
    )
    labels = enumerate(["Sea", "North", "north", None, "B", "b"], start=1)
    assert_rows_equal(tables["dim_area"].select("area_key", "area"), labels)


def test_conformed_dimensions(spark):
    expected = [
        ("area", "1", "North", 3, 1),
        ("area", "2", None, 1, 0),
        ("area", "3", "B", 2, 1),
    ]
    assert_rows_equal(keys.build_conformed_dimensions(areas(spark)), expected)


def test_lookup_audit(spark):
    audit = integrity.audit_dimension_lookups(areas(spark)).filter(
        "dimension IN ('area', 'crime')"
    )
    assert_rows_equal(audit, [("area", 7, 1, 1, 5, 12), ("crime", 7, 7, 0, 0, 7)])
