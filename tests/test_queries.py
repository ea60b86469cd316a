"""Compare built-in queries with their reference SQL on sample, edge-case and empty tables."""

import inspect

import pytest

from casemart.cli import discover_queries
from tests.comparing import assert_matches_sql, get_query_plan

QUERIES = discover_queries()

# Queries that reuse another query's reference SQL.
SHARED_STATEMENTS = {
    "global_views": "STAR_SIZES_SQL",
    "session_views": "STAR_SIZES_SQL",
    "sql_case_per_area_premis": "CASE_PER_AREA_PREMIS_SQL",
    "sql_top10_crimes": "TOP_TEN_CRIMES_SQL",
    "sql_cases_per_year": "CASES_PER_YEAR_SQL",
    "sql_crime_cases_status": "CRIME_CASES_STATUS_SQL",
}

# These are tested against brute-force results, error bounds or held-out rows instead.
QUERIES_WITHOUT_SQL = {
    "approx_distinct_profile",
    "approx_numeric_quantiles",
    "propose_star_schema",
    "fact_compaction",
    "hotspot_clusters",
    "incident_series",
    "location_zones",
    "predict_case_status",
    "impute_area",
    "forecast_monthly_counts",
}


@pytest.mark.parametrize("data", ["small_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", sorted(QUERIES.keys() - QUERIES_WITHOUT_SQL))
def test_query_matches_reference_sql(spark, request, name, data):
    query = QUERIES[name]
    data_dir = request.getfixturevalue(data)
    constant_name = SHARED_STATEMENTS.get(name, f"{name.upper()}_SQL")
    reference_sql = getattr(inspect.getmodule(query), constant_name)

    actual_df = query(spark, data_dir)

    assert_matches_sql(actual_df, reference_sql, data_dir)
    plan = get_query_plan(actual_df)
    assert not any(
        slow_operator in plan
        for slow_operator in ("Cartesian", "NestedLoop", "BatchEvalPython")
    )


@pytest.mark.parametrize("name", sorted(QUERIES_WITHOUT_SQL))
def test_query_without_reference_sql_handles_empty_tables(spark, empty_dir, name):
    fixed_row_counts = {"approx_numeric_quantiles": 21, "propose_star_schema": 18}
    assert len(QUERIES[name](spark, empty_dir).collect()) == fixed_row_counts.get(
        name, 0
    )
