"""Tests for reading export files. All input lines, including malformed ones, are synthetic."""

import pytest

from casemart.model import INCIDENT_COLUMNS
from casemart.plans.profiling import check_raw_data
from casemart.plans.publishing import run_star_etl
from tests.comparing import assert_rows_equal
from tests.samples import HEADER, SAMPLE_LINES, write_export


def line(**fields: str) -> str:
    return ";".join(fields.get(column, "") for column in INCIDENT_COLUMNS)


def test_check_raw_data_reports_unexpected_columns(spark, tmp_path):
    result_df = check_raw_data(
        spark, write_export(tmp_path / "a.csv", SAMPLE_LINES, f"{HEADER};Remark")
    )
    assert_rows_equal(
        result_df.filter("section = 'unexpected'"),
        [("unexpected", "Remark", None, None)],
    )
