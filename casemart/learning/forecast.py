"""Forecast monthly counts per area from citywide trend and seasonality, scaled by area share.

Per-area monthly counts are too sparse and noisy to estimate seasonality, so it is fitted on all
areas combined.
"""

import calendar
from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode

from casemart.operators.counting import sum_by, total
from casemart.plans.trends import count_by_area_month

# A month's weight is multiplied by this factor for each year of age.
YEARLY_DECAY = 0.8
# Default number of years to extrapolate the trend past the last observed month; it then stays flat.
TREND_YEARS = 2.0


def forecast_year(
    incidents: DataFrame, year: int, trend_years: float = TREND_YEARS
) -> DataFrame:
    """Forecast 12 months per area from prior years only, with ``actual`` and ``year_before``."""
    start_month = year * 12
    month_index = col("month_number")
    counts = count_by_area_month(incidents)
    history = counts.filter(month_index < start_month)
    # Safe to collect: one row per calendar month, regardless of table size.
    city_counts = dict(sum_by(history, month_index).collect())
    last_month = max(city_counts, default=start_month)
    weight = col("n") * F.pow(lit(YEARLY_DECAY), (last_month - month_index) / 12)
    total_weight = sum(
        n * YEARLY_DECAY ** ((last_month - month) / 12)
        for month, n in city_counts.items()
    )
    city_forecast = lit(forecast_city_counts(city_counts, start_month, trend_years))
    forecasts = (
        history.groupBy("area_code")
        .agg((F.sum(weight) / total_weight).alias("share"))
        .select("*", posexplode(city_forecast).alias("place", "city"))
        .selectExpr("area_code", "place + 1 AS month", "share * city AS forecast")
    )
    actuals = counts.groupBy("area_code", (month_index % 12 + 1).alias("month")).agg(
        total("n", month_index.between(start_month, start_month + 11)).alias("actual"),
        total("n", month_index.between(start_month - 12, start_month - 1)).alias(
            "year_before"
        ),
    )
    return forecasts.join(actuals, ["area_code", "month"], "left").fillna(0)


def forecast_city_counts(
    counts: Mapping[int, int], start_month: int, trend_years: float = TREND_YEARS
) -> list[float]:
    """Forecast 12 months from ``start_month``, given historical counts keyed by month index.

    The log daily rate is regressed on an intercept, a linear trend and month-of-year effects.
    Months are weighted by row count and recency, so old outlier dates don't skew the trend.
    A small ridge penalty on the trend and seasonal terms stabilizes them when history is short.
    """
    if not counts:
        return [0.0] * 12
    months, n = np.array(sorted(counts.items())).T
    year_offsets = (months - months[-1]) / 12
    weights = n * YEARLY_DECAY**-year_offsets
    design = _build_design_matrix(months, year_offsets)
    penalty = np.diag([0.0] + [1.0] * (design.shape[1] - 1))
    weighted = design.T * weights
    coefficients = np.linalg.solve(
        weighted @ design + penalty, weighted @ np.log(n / _days_in_month(months))
    )
    future_months = np.arange(start_month, start_month + 12)
    years_ahead = np.minimum((future_months - months[-1]) / 12, trend_years)
    return (
        np.exp(_build_design_matrix(future_months, years_ahead) @ coefficients)
        * _days_in_month(future_months)
    ).tolist()


def _build_design_matrix(months: np.ndarray, year_offsets: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.ones(len(months)), year_offsets, np.eye(12)[months % 12]]
    )


def _days_in_month(months: np.ndarray) -> np.ndarray:
    return np.array(
        [calendar.monthrange(m // 12, m % 12 + 1)[1] for m in months.tolist()]
    )
