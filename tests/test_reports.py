"""Tests for the star schema and its reports, with hand-computed results for a six-row sample."""

import pytest

from casemart.plans import reports
from casemart.plans.star import build_star, with_date
from casemart.sources.tables import read_incidents
from tests.comparing import assert_rows_equal, get_query_plan
from tests.samples import create_incidents_df

EXPECTED = {
    "case_per_area_premis": [
        ("North", "STREET", 2),
        ("North", "SHOP; RETAIL", 1),
        ("South", "STREET", 2),
        ("South", None, 1),
    ],
    "top10_crimes": [("THEFT", 3), ("ASSAULT, SIMPLE", 2), ("FRAUD", 1)],
    "cases_per_year": [(None, None, 1), (2020, 2, 2), (2020, 12, 1), (2021, 1, 2)],
    "crime_cases_status": [
        ("ASSAULT, SIMPLE", "Closed", 1),
        ("ASSAULT, SIMPLE", "Open", 1),
        ("FRAUD", None, 1),
        ("THEFT", "Closed", 1),
        ("THEFT", "Open", 2),
    ],
    "victim_sex_age": [
        ("Group A", "F", "10", 1),
        ("Group A", "F", "9", 1),
        ("Group A", "F", "Total Age", 2),
        ("Group A", "M", "10", 1),
        ("Group A", "M", "Total Age", 1),
        ("Group A", "TOTAL", "Total Age", 3),
        ("Group B", "TOTAL", "Total Age", 1),
        ("Group B", "TOTAL", "Total Age", 1),
        ("Group B", "TOTAL", "Total Age", 2),
        ("Group B", "X", "0", 1),
        ("Group B", "X", "Total Age", 1),
        ("TOTAL", "M", "35", 1),
        ("TOTAL", "M", "Total Age", 1),
        ("TOTAL", "TOTAL", "Total Age", 1),
        ("TOTAL", "TOTAL", "Total Age", 6),
    ],
}


def test_top_crimes_breaks_ties_by_label(spark):
    rows = [
        {"crime_code": -code, "crime_description": chr(65 + code)} for code in range(12)
    ]
    top_crimes_df = reports.top_crimes(build_star(create_incidents_df(spark, rows)))
    assert_rows_equal(
        top_crimes_df, [(label, 1) for label in "ABCDEFGHIJ"], ordered=True
    )


def test_reports_use_dates_parsed_with_custom_format(spark):
    incidents_df = with_date(
        create_incidents_df(spark, [{"date_occured": "17.08.2024"}]), "dd.MM.yyyy"
    )
    assert_rows_equal(reports.cases_per_year(build_star(incidents_df)), [(2024, 8, 1)])


def test_report_prunes_unused_columns(spark, small_dir):
    plan = get_query_plan(
        reports.top_crimes(build_star(read_incidents(spark, small_dir)))
    )

    assert {line for line in plan.splitlines() if line.startswith("ReadSchema")} == {
        "ReadSchema: struct<crime_code:int>",
        "ReadSchema: struct<crime_code:int,crime_description:string>",
    }
