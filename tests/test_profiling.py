from datetime import date, timedelta

import pytest

from casemart.model import DIMENSIONS, INCIDENT_COLUMNS
from casemart.plans import design, estimates, integrity, profiling, trends
from casemart.queries import profiling as queries
from casemart.queries.shared_sql import INCIDENTS_WITH_DATES
from tests.comparing import assert_rows_equal, connect_duckdb
from tests.samples import create_incidents_df


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_estimates_are_within_five_percent(spark, data_dir):
    profile_df = queries.approx_distinct_profile(spark, data_dir)
    actual = {(row.period, row.column_name): row for row in profile_df.collect()}

    with connect_duckdb(data_dir) as connection:
        connection.sql(f"CREATE TABLE dated AS FROM {INCIDENTS_WITH_DATES}")
        for column in INCIDENT_COLUMNS:
            exact_counts = connection.sql(
                f"""SELECT if(grouping(year) = 1, 'all', coalesce(year::text, 'undated')),
                    count({column}), count(DISTINCT {column}) FROM dated GROUP BY ROLLUP (year)"""
            )
            for period, non_null, distinct in exact_counts.fetchall():
                row = actual.pop((period, column))
                assert row.non_null == non_null
                assert abs(row.n_distinct - distinct) <= max(2, 0.05 * distinct)
    assert not actual


def test_merge_sketches_combines_selected_periods(spark):
    values = [("2020", ""), ("2021", ""), ("2021", "F"), ("2022", "M")]
    rows = [{"date_occured": day, "victim_sex": sex} for day, sex in values]
    sketches_df = estimates.build_yearly_sketches(create_incidents_df(spark, rows))

    merged_df = estimates.merge_sketches(sketches_df, "early", ["2020", "2021"])

    actual_df = estimates.estimate_distinct_counts(merged_df).filter(
        "column_name IN ('victim_sex', 'weapon')"
    )
    assert_rows_equal(
        actual_df, [("early", "victim_sex", 3, 2), ("early", "weapon", 0, 0)]
    )


def test_quantiles_are_within_rank_error(spark, data_dir):
    quantiles = queries.approx_numeric_quantiles(spark, data_dir).collect()

    assert len(quantiles) == 21
    with connect_duckdb(data_dir) as connection:
        for column, percentile, n, value in quantiles:
            row_count, n_below, n_at_or_below = connection.execute(
                f"""SELECT count(*), count_if({column} < $1), count_if({column} <= $1)
                FROM incidents WHERE isfinite({column}::double)""",
                [value],
            ).fetchone()
            target_rank, tolerance = percentile / 100 * n, 0.001 * n + 1
            assert n == row_count and n_below < n_at_or_below
            assert (
                n_below <= target_rank + tolerance
                and n_at_or_below >= target_rank - tolerance
            )


def test_value_counts_threshold_is_exclusive(spark):
    incidents_df = create_incidents_df(
        spark, [{"crime_code": n} for n in (499, 500, 501) for _ in range(n)]
    )
    counts_df = profiling.compute_frequencies(
        incidents_df, ["crime_code", "weapon_code"]
    )
    frequent_df = profiling.value_counts(counts_df, above=profiling.CHART_THRESHOLD)
    assert_rows_equal(frequent_df, [("crime_code", "501", 501)])


@pytest.mark.parametrize("data", ["small_dir", "medium_dir"])
def test_proposed_star_schema_matches_current_model(spark, request, data):
    proposal_df = queries.propose_star_schema(spark, request.getfixturevalue(data))

    assert_rows_equal(
        proposal_df.select("column_name", "role", "determined_by"),
        [
            ("case_id", "fact_key", None),
            ("date_occured", "date", None),
            *((dimension.code, "dimension_key", None) for dimension in DIMENSIONS),
            *(
                (dimension.label, "dimension_attribute", dimension.code)
                for dimension in DIMENSIONS
            ),
            *(
                (column, "fact_attribute", None)
                for column in ("victim_age", "victim_sex")
            ),
            *((column, "measure", None) for column in ("latitude", "longitude")),
        ],
    )


def test_hierarchy_becomes_one_dimension_keyed_by_finest_grain(spark):
    df = spark.range(2000).selectExpr(
        "id % 4 AS district",
        "concat('Beat ', id % 40) AS beat",
        "id % 40 AS beat_id",
        "id % 7 AS shift",
    )
    assert_rows_equal(
        design.propose_star_schema(df).select("column_name", "table_name", "role"),
        [
            ("district", "dim_beat", "dimension_attribute"),
            ("beat", "dim_beat", "dimension_attribute"),
            ("beat_id", "dim_beat", "dimension_key"),
            ("shift", "fact", "fact_attribute"),
        ],
    )


def test_invalid_rows_are_quarantined_once_with_all_failed_rules(spark, tmp_path):
    valid_row = {"date_occured": "2022-03-09", "latitude": 38.9, "longitude": 0.0}
    valid_row |= {
        "area_code": 1,
        "crime_code": 1,
        "premis_code": 1,
        "case_status_code": "",
    }
    cases = [(1, 120), (2, 0), (2, 121)]
    rows = [
        {**valid_row, "case_id": case_id, "victim_age": age} for case_id, age in cases
    ]
    integrity.validate(
        create_incidents_df(spark, [{**valid_row, "case_id": 8}, {"case_id": 9}]),
        str(tmp_path),
    )

    result = integrity.validate(create_incidents_df(spark, [*rows, {}]), str(tmp_path))

    assert_rows_equal(result.accepted, create_incidents_df(spark, rows[:1]).collect())
    assert_rows_equal(
        result.quarantined.select("victim_age", "failed_rules"),
        [
            (0, ["repeated_case_id"]),
            (121, ["repeated_case_id", "bad_age"]),
            (None, ["no_case_id", "no_day", "no_code", "no_location"]),
        ],
    )


def test_label_variants_are_classified_by_difference_type(spark):
    variants = {
        None: "missing",
        " Pier\u00a0café": "spacing",
        "PIER CAFÉ": "case",
        "Pier cafe\u0301": "unicode_form",
        "Pier c": "cut",
        "Landing stage": "other",
    }
    labels = [*variants, "Pier café", "Pier café"]
    incidents_df = create_incidents_df(
        spark, [{"area_code": 1, "area": label} for label in labels]
    )

    assert_rows_equal(
        integrity.find_label_variants(incidents_df).select("label", "difference"),
        variants.items(),
    )


@pytest.mark.parametrize("strays", [[], ["1900-01-01", "9999-12-31"]])
def test_reporting_gaps_are_flagged_only_in_high_volume_areas(spark, strays):
    days = [date(2022, 1, 1) + timedelta(offset) for offset in range(100)]
    days_by_area = {
        1: (days[:40] + days[60:]) * 2,
        2: days[20:80] * 2,
        3: [days[0], days[-1], *strays],
    }
    rows = [
        {"area_code": area, "date_occured": str(day)}
        for area, area_days in days_by_area.items()
        for day in area_days
    ]

    assert_rows_equal(
        trends.find_reporting_gaps(create_incidents_df(spark, rows)),
        [
            (1, days[40], days[59], 20, 32.0),
            (2, days[0], days[19], 20, 24.0),
            (2, days[80], days[99], 20, 24.0),
        ],
    )


@pytest.mark.parametrize(
    "start, end, length", [(0, 90, 151), (59, 151, 151), (0, 60, 92)]
)
def test_reporting_gaps_include_sparse_leading_and_trailing_months(
    spark, start, end, length
):
    days = [date(2022, 1, 1) + timedelta(offset) for offset in range(length)]
    days_by_area = {area: days[start:end] for area in range(22)}
    days_by_area |= {22: days, 23: [*days, "1900-01-01", days[-1] + timedelta(33)]}
    rows = [
        {"area_code": area, "date_occured": str(day)}
        for area, area_days in days_by_area.items()
        for day in area_days
    ]

    gaps_df = trends.find_reporting_gaps(create_incidents_df(spark, rows)).drop(
        "expected"
    )

    gap_days = days[:start] + days[end:]
    assert_rows_equal(
        gaps_df,
        [(area, gap_days[0], gap_days[-1], len(gap_days)) for area in range(22)],
    )


def test_find_duplicate_filings_returns_every_case_id(spark):
    incident = {
        "date_occured": "2022-03-09",
        "crime_code": 1,
        "latitude": 5.0,
        "longitude": 6.0,
    }
    rows = [{**incident, "case_id": case_id} for case_id in (7, 5, 5, 6, None)]
    rows += [{**incident, "case_id": 9, "victim_age": 30}] * 2

    duplicates_df = integrity.find_duplicate_filings(create_incidents_df(spark, rows))

    columns = ("case_id", "n_rows", "first_case_id", "n_cases")
    assert_rows_equal(
        duplicates_df.select(*columns), [(5, 2, 5, 3), (6, 1, 5, 3), (7, 1, 5, 3)]
    )
