"""Incident time series. Rows are aggregated first, so window size is bounded by the date range."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    explode,
    expr,
    lag,
    lead,
    lit,
    sequence,
    struct,
    unix_date,
    when,
    year,
)

from casemart.functions.dates import month_number, month_parts
from casemart.operators.counting import count_by, rank_within, total
from casemart.plans.star import with_date
from casemart.workspace import stage

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)


def count_by_area_month(incidents: DataFrame) -> DataFrame:
    """Count rows per non-null ``area_code`` and ``month_number``. The result is staged."""
    month = month_number(col("date")).alias("month_number")
    return stage(count_by(with_date(incidents), "area_code", month)).dropna()


def count_by_area_day(incidents: DataFrame) -> DataFrame:
    """Count rows per non-null ``area_code`` and ``date``. The result is staged."""
    return stage(count_by(with_date(incidents), "area_code", "date")).dropna()


def monthly_trend(incidents: DataFrame) -> DataFrame:
    """Return zero-filled monthly counts per area, with YTD totals and year-over-year change."""
    counts = count_by_area_month(incidents)
    month_range = counts.agg(
        sequence(F.min("month_number"), F.max("month_number"))
    ).scalar()
    spine = (
        counts.select("area_code")
        .distinct()
        .withColumn("month_number", explode(month_range))
    )
    series = spine.join(counts, ["area_code", "month_number"], "left").fillna(0)
    area_window = Window.partitionBy("area_code").orderBy("year", "month")
    ytd_window = Window.partitionBy("area_code", "year").orderBy("month")
    return (
        series.withColumns(month_parts(col("month_number")))
        .withColumn("n_year_before", lag("n", 12).over(area_window))
        .withColumn("year_to_date", F.sum("n").over(ytd_window))
        .select("area_code", "year", "month", "n", "year_to_date", "n_year_before")
        .withColumn("change", expr("try_divide(n - n_year_before, n_year_before)"))
    )


def detect_daily_spikes(
    incidents: DataFrame, lookback_days: int = 28, factor: int = 3, min_count: int = 5
) -> DataFrame:
    """Return daily counts per area, flagging those above ``factor`` times the trailing mean.

    A spike also requires at least ``min_count`` rows. ``n_prior`` is null where the lookback
    window starts before the first date in the data.
    """
    counts = count_by_area_day(incidents)
    epoch_day, n = unix_date("date"), col("n")
    window = (
        Window.partitionBy("area_code")
        .orderBy(epoch_day)
        .rangeBetween(-lookback_days, -1)
    )
    has_full_window = epoch_day - lookback_days >= counts.agg(F.min(epoch_day)).scalar()
    is_spike = (n >= min_count) & (n * lookback_days > col("n_prior") * factor)
    return (
        counts.withColumn("n_prior", coalesce(F.sum(n).over(window), lit(0)))
        .withColumn("n_prior", when(has_full_window, col("n_prior")))
        .withColumn("is_spike", coalesce(is_spike, lit(False)))
    )


def get_active_period(
    counts: DataFrame, max_gap_days: int = 31
) -> tuple[Column, Column]:
    """Return the start and end dates of the data, excluding outlier dates.

    The period covers all active months: those with over 10% of the peak month's (area, date)
    pairs. It extends in both directions until it reaches a gap of more than ``max_gap_days``
    consecutive days without rows.
    """
    months = counts.groupBy(month_number(col("date"))).agg(
        count("*").alias("n"), F.min("date").alias("first"), F.max("date").alias("last")
    )
    active_months = months.filter(10 * col("n") > months.agg(F.max("n")).scalar())
    date = col("date")
    date_window = Window.orderBy("date")
    days = counts.select(date).distinct()
    days = days.select(
        date,
        (datediff(date, lag(date).over(date_window)) - 1).alias("empty_before"),
        (datediff(lead(date).over(date_window), date) - 1).alias("empty_after"),
    ).crossJoin(
        active_months.agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )
    is_period_start, is_period_end = (
        coalesce(col(gap_column) > max_gap_days, lit(True))
        for gap_column in ("empty_before", "empty_after")
    )
    start_date, end_date = days.agg(
        F.max(when(is_period_start & (date <= col("first")), date)),
        F.min(when(is_period_end & (date >= col("last")), date)),
    ).first()
    return tuple(
        lit(day and day.isoformat()).cast("date") for day in (start_date, end_date)
    )


def find_reporting_gaps(
    incidents: DataFrame, min_expected: float = 20.0, max_gap_days: int = 31
) -> DataFrame:
    """Find date ranges with no rows for an area that are too long to be explained by chance.

    ``expected`` is the area's daily mean multiplied by the gap length. Leading and trailing gaps
    are included for areas that start reporting late or stop early. Only dates within
    :func:`get_active_period` are considered, so outlier dates neither create nor mask gaps.
    """
    counts = count_by_area_day(incidents)
    start_date, end_date = get_active_period(counts, max_gap_days)
    counts = counts.filter(col("date").between(start_date, end_date))
    active_period = struct(start_date.alias("first"), end_date.alias("last"))
    area_window = Window.partitionBy("area_code")
    helper_columns = {
        "span": active_period,
        "rows": F.sum("n").over(area_window),
        "previous": lag("date").over(area_window.orderBy("date")),
        "next": lead("date").over(area_window.orderBy("date")),
    }
    gaps_expr = """stack(2,
        coalesce(previous + 1, span.first), date - 1,
        date + 1, if(next IS NULL, span.last, NULL)
    ) AS (first_day, last_day)"""
    return (
        counts.withColumns(helper_columns)
        .selectExpr(
            "area_code",
            gaps_expr,
            "rows / (datediff(span.last, span.first) + 1) AS mean",
        )
        .withColumn("days", datediff("last_day", "first_day") + 1)
        .withColumn("expected", col("days") * col("mean"))
        .filter((col("days") > 0) & (col("expected") >= min_expected))
        .drop("mean")
    )


def top_crimes_per_area(incidents: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` offences per area and year, with their share and prior-year rank."""
    counts = count_by(
        with_date(incidents), "area_code", year("date").alias("year"), "crime_code"
    )
    area_year_total = F.sum("n").over(Window.partitionBy("area_code", "year"))
    prior_year = (
        Window.partitionBy("area_code", "crime_code")
        .orderBy("year")
        .rangeBetween(-1, -1)
    )
    return (
        rank_within(counts.dropna(), ["area_code", "year"], "crime_code")
        .withColumn("share", col("n") / area_year_total)
        .withColumn("previous_rank", F.min("rank").over(prior_year))
        .filter(col("rank") <= k)
        .select(
            "area_code", "year", "rank", "crime_code", "n", "share", "previous_rank"
        )
    )


def weekday_crosstab(incidents: DataFrame) -> DataFrame:
    """Pivot each offence's counts by day of the week, with an extra column for null dates."""
    counts = count_by(
        with_date(incidents), "crime_code", F.weekday("date").alias("weekday")
    )
    weekday = col("weekday")
    return counts.groupBy("crime_code").agg(
        *(
            total("n", weekday == index).alias(name)
            for index, name in enumerate(WEEKDAYS)
        ),
        total("n", weekday.isNull()).alias("undated"),
        total("n").alias("n"),
    )
