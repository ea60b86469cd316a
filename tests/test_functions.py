"""Tests for column expressions. The malformed input strings are synthetic."""

from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, make_date, trunc

from casemart.functions import dates
from casemart.functions.geo import grid_cell, has_valid_coordinates
from casemart.operators.reshaping import create_literal_df
from tests.comparing import assert_rows_equal


def apply_column_function(spark, function, texts):
    df = create_literal_df(spark, [(text,) for text in texts], "text string")
    return dict(df.select("text", function(col("text"))).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("zone", ["UTC", "Pacific/Kiritimati", "America/Los_Angeles"])
def test_parse_date_is_independent_of_ansi_mode_and_time_zone(
    spark, set_conf, ansi, zone
):
    set_conf("spark.sql.ansi.enabled", ansi)
    set_conf("spark.sql.session.timeZone", zone)
    valid_cases = {
        "2022-03-09": date(2022, 3, 9),
        "\t2022-3-9 \n": date(2022, 3, 9),
        "2022-03-09 13:15:00": date(2022, 3, 9),
        "2022-03-09T23:59:59-11:00": date(2022, 3, 9),
        "2022-03-09 after\ndark": date(2022, 3, 9),
        "2022-03": date(2022, 3, 1),
        "2022": date(2022, 1, 1),
        "0001-01-01": date(1, 1, 1),
        "1582-10-10": date(1582, 10, 10),
        "9999-12-31": date(9999, 12, 31),
    }
    invalid_cases = [
        None,
        "",
        "2021-02-29",
        "0000-01-01",
        "+2022-03-09",
        "12022-03-09",
        "22-03-09",
    ]
    invalid_cases += [
        "2022-03 10:00",
        "2022-03-",
        "2022-003-09",
        "2022-03-09x",
        "2022-03-09\x01",
    ]
    invalid_cases += ["03/09/2022 01:15:00 PM", "٢٠٢٢"]
    expected = {**valid_cases, **dict.fromkeys(invalid_cases)}

    assert apply_column_function(spark, dates.parse_date, expected) == expected


def test_parse_month_first_requires_valid_date_in_exact_format(spark):
    expected = {
        "03/09/2022 01:15:00 PM": date(2022, 3, 9),
        "03/09/2022 12:00:00 am": date(2022, 3, 9),
        "03/09/2022 00:15:00 AM": None,
        "03/09/2022 13:15:00 PM": None,
        "03/09/2022 01:60:00 PM": None,
        "03/09/2022 01:15:00 PM ": None,
        "02/29/2021 01:15:00 PM": None,
        "03/09/0000 01:15:00 PM": None,
        "3/9/2022 01:15:00 PM": None,
        "2022-03-09": None,
    }
    assert apply_column_function(spark, dates.parse_month_first, expected) == expected


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Apia", "Pacific/Kiritimati"])
def test_parses_and_formats_dates_skipped_by_session_time_zone(spark, set_conf, zone):
    set_conf("spark.sql.session.timeZone", zone)
    rows = [
        ("12/30/2011 01:15:00 PM",),
        ("12/31/1994 11:59:59 PM",),
        ("01/01/0001 12:00:00 AM",),
    ]
    date_col = dates.parse_month_first(col("text"))

    assert_rows_equal(
        create_literal_df(spark, rows, "text string").select(
            date_col, *dates.date_names(date_col).values()
        ),
        [
            (date(2011, 12, 30), "Friday", "December"),
            (date(1994, 12, 31), "Saturday", "December"),
            (date(1, 1, 1), "Monday", "January"),
        ],
    )


def test_strict_mode_raises_on_invalid_date_but_allows_null(spark):
    def parse_strict(text):
        return dates.parse_date(text, "dd.MM.yyyy", strict=True)

    expected = {"17.08.2024": date(2024, 8, 17), None: None}
    assert apply_column_function(spark, parse_strict, expected) == expected
    with pytest.raises(SparkRuntimeException, match="Unreadable date: '30.02.2020'"):
        apply_column_function(spark, parse_strict, ["30.02.2020"])


def test_date_keys_and_month_numbers_round_trip_for_all_dates(spark):
    dates_df = spark.range(date.max.toordinal()).selectExpr(
        "DATE '0001-01-01' + int(id) AS day"
    )
    date_col = col("day")
    parts = dates.month_parts(dates.month_number(date_col))
    first_of_month = make_date(parts["year"], parts["month"], lit(1))
    decoded_date = dates.date_from_key(dates.date_key(date_col))
    round_trips = (decoded_date == date_col) & (
        first_of_month == trunc(date_col, "month")
    )

    assert dates_df.filter(round_trips).count() == date.max.toordinal()


def test_validates_coordinates_and_assigns_grid_cells(spark):
    invalid_points = [(0.0, 0.0), (None, 5.0), (float("nan"), 5.0), (91.0, 5.0)]
    points = [*invalid_points, (0.0, 5.0), (38.905, -0.001)]
    df = create_literal_df(spark, points, "latitude double, longitude double")

    assert df.filter(~has_valid_coordinates()).count() == 4
    assert_rows_equal(
        df.filter(has_valid_coordinates()).select(*grid_cell(100).values()),
        [(0, 500), (3890, -1)],
    )
