"""Tests that evaluate the models on holdout data."""

import math
from collections import Counter, defaultdict
from statistics import mean

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from casemart.learning import forecast, status, territories, zones
from casemart.plans.star import with_date
from casemart.queries import learning
from casemart.queries.learning import HOLDOUT_START_DATE
from casemart.queries.shared_sql import INCIDENTS_WITH_DATES
from casemart.sources.tables import read_incidents
from tests.brute_force import read_geolocated_rows
from tests.comparing import assert_matches_sql, assert_rows_equal, collect_rows
from tests.samples import create_incidents_df


@pytest.fixture(params=["small_dir", "medium_dir"])
def sample_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def other_future_dir(spark, small_dir, tmp_path_factory):
    """Write the small sample plus two copies of each holdout row with altered area and status."""
    incidents_df = read_incidents(spark, small_dir)
    output_dir = tmp_path_factory.mktemp("future")
    holdout_df = (
        with_date(incidents_df).filter(col("date") >= HOLDOUT_START_DATE).drop("date")
    )
    overrides = {"case_id": lit(-1), "area_code": lit(1), "case_status_code": lit("?")}
    perturbed_df = holdout_df.withColumns(overrides)
    incidents_df.union(perturbed_df).union(perturbed_df).write.parquet(
        str(output_dir / "incidents.parquet")
    )
    return str(output_dir)


def squared_distances(points, centroids):
    return ((np.array(points)[:, None] - np.array(centroids)) ** 2).sum(axis=2)


class TestZones:
    @pytest.mark.parametrize(
        "data", ["small_dir", "medium_dir", "large_dir", "odd_dir"]
    )
    def test_squared_error_is_near_or_below_area_baseline(self, spark, request, data):
        data_dir = request.getfixturevalue(data)
        points_by_area = defaultdict(list)
        for row in read_geolocated_rows(data_dir):
            points_by_area[row["area_code"]].append((row["latitude"], row["longitude"]))
        points = [point for group in points_by_area.values() for point in group]
        area_centroids = [
            np.mean(group, axis=0)
            for area, group in points_by_area.items()
            if area is not None
        ]

        zone_rows = sorted(learning.location_zones(spark, data_dir).collect())

        centroids = [
            (zone.centre_latitude, zone.centre_longitude) for zone in zone_rows
        ]
        distances = squared_distances(points, centroids)
        nearest = distances.argmin(axis=1)
        errors = distances.min(axis=1)
        assert [zone.zone for zone in zone_rows] == list(range(1, len(zone_rows) + 1))
        assert len(zone_rows) <= 24 and centroids == sorted(centroids)
        assert [zone.n for zone in zone_rows] == np.bincount(nearest).tolist()
        assert [zone.squared_error for zone in zone_rows] == pytest.approx(
            np.bincount(nearest, errors)
        )
        assert (
            errors.sum()
            <= 1.2 * squared_distances(points, area_centroids).min(axis=1).sum()
        )

    def test_one_centroid_per_distinct_point_when_fewer_points_than_zones(self, spark):
        rows = [{"latitude": y, "longitude": 1.0} for y in (3.0, 2.0, 2.0)]
        assert zones.fit_centroids(create_incidents_df(spark, rows)) == [
            (2.0, 1.0),
            (3.0, 1.0),
        ]

    def test_warns_when_fit_does_not_converge(self, spark, small_dir):
        with pytest.warns(UserWarning, match="did not converge"):
            zones.fit_centroids(read_incidents(spark, small_dir), max_iterations=1)

    def test_assigns_ties_to_lower_zone_and_skips_empty_clusters(self, spark):
        incidents_df = create_incidents_df(
            spark, [{"latitude": y, "longitude": 1.0} for y in (2.0, 3.0)]
        )
        summary_df = zones.summarize_zones(
            incidents_df, [(-9.0, 1.0), (1.0, 1.0), (3.0, 1.0)]
        )
        assert_rows_equal(summary_df, [(1, 1.0, 1.0, 1, 1.0), (2, 3.0, 1.0, 1, 0.0)])


class TestStatus:
    def test_outperforms_majority_class_baseline(self, spark, sample_dir):
        scored_df = learning.predict_case_status(spark, sample_dir).dropna(
            subset="case_status_code"
        )
        rows = scored_df.collect()

        accuracy = mean(row.predicted_status == row.case_status_code for row in rows)
        baseline_accuracy = max(
            Counter(row.case_status_code for row in rows).values()
        ) / len(rows)
        assert accuracy >= baseline_accuracy + 0.15
        assert mean(row.confidence for row in rows) == pytest.approx(accuracy, abs=0.1)

    def test_scores_every_holdout_row(self, spark, odd_dir):
        scored_df = learning.predict_case_status(spark, odd_dir)
        columns = ["case_id", *status.FEATURES, "case_status_code"]

        valid_df = scored_df.filter(
            "predicted_status IS NOT NULL AND confidence BETWEEN 0 AND 1"
        )
        holdout_sql = f"SELECT {', '.join(columns)} FROM {INCIDENTS_WITH_DATES} WHERE year >= 2024"
        assert_matches_sql(valid_df.select(*columns), holdout_sql, odd_dir)

    def test_holdout_rows_do_not_leak_into_training(
        self, spark, small_dir, other_future_dir
    ):
        perturbed_df = learning.predict_case_status(spark, other_future_dir).filter(
            "NOT case_id <=> -1"
        )
        assert_rows_equal(
            perturbed_df, collect_rows(learning.predict_case_status(spark, small_dir))
        )

    def test_saved_model_falls_back_to_class_priors_for_unseen_codes(
        self, spark, tmp_path
    ):
        def make_case(code, status_code=None):
            return {
                **dict.fromkeys(status.FEATURES, code),
                "case_status_code": status_code,
            }

        train_df = create_incidents_df(
            spark, [make_case(1, "A")] * 30 + [make_case(None, "B")] * 10
        )
        batch_df = create_incidents_df(spark, [make_case(None), make_case(9)])

        status.train(train_df, str(tmp_path))
        null_row, unseen_row = status.score(batch_df, str(tmp_path)).collect()

        assert null_row.predicted_status == "B"
        assert (unseen_row.predicted_status, unseen_row.confidence) == (
            "A",
            pytest.approx(0.75),
        )

    def test_scores_high_cardinality_statuses(self, spark, tmp_path):
        feature_exprs = [f"int(id) AS {feature}" for feature in status.FEATURES]
        cases_df = spark.range(100_001).selectExpr(
            *feature_exprs, "string(id) AS case_status_code"
        )

        status.train(cases_df, str(tmp_path))
        scored_df = status.score(cases_df.filter("area_code > 99900"), str(tmp_path))

        assert scored_df.filter("predicted_status = case_status_code").count() == 100


class TestTerritories:
    def test_predicts_holdout_areas_accurately(self, spark, sample_dir):
        rows = learning.impute_area(spark, sample_dir).collect()
        predictions = {
            (row.latitude, row.longitude): row.predicted_area_code for row in rows
        }

        is_correct = [
            predictions[row["latitude"], row["longitude"]] == row["area_code"]
            for row in read_geolocated_rows(sample_dir)
            if row["area_code"] is not None
            and row["date"]
            and row["date"] >= HOLDOUT_START_DATE
        ]
        assert mean(is_correct) >= 0.9

    def test_counts_rows_and_predicts_area_for_every_point(self, spark, odd_dir):
        areas_by_point = defaultdict(list)
        for row in read_geolocated_rows(odd_dir):
            areas_by_point[row["latitude"], row["longitude"]].append(row["area_code"])

        result_df = (
            learning.impute_area(spark, odd_dir).dropna().drop("predicted_area_code")
        )

        assert_rows_equal(
            result_df,
            [
                (*point, len(codes), codes.count(None))
                for point, codes in areas_by_point.items()
            ],
        )

    def test_holdout_rows_do_not_leak_into_training(
        self, spark, small_dir, other_future_dir
    ):
        original_df, perturbed_df = (
            learning.impute_area(spark, data_dir).drop("n", "n_missing")
            for data_dir in (small_dir, other_future_dir)
        )
        assert_rows_equal(perturbed_df, collect_rows(original_df))

    def test_mislabeled_row_does_not_determine_its_own_prediction(self, spark):
        labeled_latitudes = [(38.9, 1)] * 3 + [(38.903, 2)] + [(10.0, 2)] * 9
        rows = [
            {"latitude": y, "longitude": 5.0, "area_code": area}
            for y, area in labeled_latitudes
        ]
        incidents_df = create_incidents_df(spark, rows)

        result_df = territories.predict_areas(
            incidents_df, incidents_df.filter("latitude = 38.903")
        )

        assert_rows_equal(
            result_df.select("area_code", "predicted_area_code"), [(2, 1)]
        )


class TestForecast:
    def test_outperforms_prior_year_baseline(self, spark, sample_dir):
        rows = learning.forecast_monthly_counts(spark, sample_dir).collect()

        total_abs_error = sum(abs(row.forecast - row.actual) for row in rows)
        assert total_abs_error < sum(abs(row.year_before - row.actual) for row in rows)

    def test_returns_twelve_valid_forecasts_per_area_with_history(self, spark, odd_dir):
        valid_df = learning.forecast_monthly_counts(spark, odd_dir).filter(
            "forecast BETWEEN 0 AND 1e9"
        )
        expected_sql = f"""
            SELECT area_code, wanted::int AS month,
                count(*) FILTER (year = 2024 AND month = wanted) AS actual,
                count(*) FILTER (year = 2023 AND month = wanted) AS year_before
            FROM (SELECT *, unnest(range(1, 13)) AS wanted FROM {INCIDENTS_WITH_DATES} WHERE area_code IS NOT NULL)
            GROUP BY area_code, wanted HAVING min(year) < 2024
        """
        assert_matches_sql(valid_df.drop("forecast"), expected_sql, odd_dir)

    def test_holdout_rows_do_not_leak_into_training(
        self, spark, small_dir, other_future_dir
    ):
        original_df, perturbed_df = (
            learning.forecast_monthly_counts(spark, data_dir).drop("actual")
            for data_dir in (small_dir, other_future_dir)
        )
        assert_rows_equal(perturbed_df, collect_rows(original_df))

    def test_extrapolates_trend_and_seasonality_despite_outlier_date(self):
        def simulate_count(month):
            return round(
                10_000 * 1.005 ** (month - 2019 * 12) * (1 + 0.3 * math.sin(month % 12))
            )

        history = {
            month: simulate_count(month) for month in range(2019 * 12, 2023 * 12)
        } | {1900 * 12: 5}

        expected = [simulate_count(month) for month in range(2023 * 12, 2024 * 12)]
        assert forecast.forecast_city_counts(history, 2023 * 12) == pytest.approx(
            expected, rel=0.02
        )

    def test_one_month_of_history_gives_constant_daily_rate(self):
        assert forecast.forecast_city_counts({12: 31}, 2024 * 12)[:3] == pytest.approx(
            [31, 29, 31]
        )
