"""Derive label history, status history and correction audits from the change feed."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    inline,
    lag,
    last_day,
    lead,
    lit,
    row_number,
    struct,
    to_date,
    when,
)

from casemart.functions.dates import seconds_between
from casemart.model import (
    AREA,
    CODE_COLUMNS,
    CRIME,
    INCIDENT_COLUMNS,
    PREMIS,
    STATUS,
    VERSION_ORDER,
)
from casemart.operators.counting import count_by, count_sets, most_frequent, sum_by
from casemart.operators.joins import lookup
from casemart.operators.ordering import runs
from casemart.operators.reshaping import unpivot_rows
from casemart.operators.versions import latest
from casemart.plans.feed import get_case_versions, get_current_cases, exclude_withdrawn
from casemart.plans.profiling import compute_drift, compute_frequencies
from casemart.plans.reports import (
    BY_CRIME_STATUS,
    BY_AREA_PREMIS,
    case_per_area_premis,
    crime_cases_status,
)
from casemart.plans.star import Star, unpivot_dimensions, fact_rows
from casemart.workspace import stage


def build_label_history(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each code's labels, each valid until the next one starts.

    Only the latest record of each date is used, so the window sorts one row per code and date,
    regardless of how many records the code has.
    """
    entries = unpivot_dimensions(exclude_withdrawn(feed), keep=VERSION_ORDER).dropna()
    dated = entries.withColumn("valid_from", to_date("changed_at"))
    daily_labels = latest(dated, ["dimension", "code", "valid_from"], VERSION_ORDER)
    code_window = Window.partitionBy("dimension", "code").orderBy("valid_from")
    label_changes = daily_labels.withColumn(
        "before", lag("label").over(code_window)
    ).filter("NOT label <=> before")
    return label_changes.select(
        "dimension",
        "code",
        row_number().over(code_window).alias("version"),
        "label",
        "valid_from",
        lead("valid_from").over(code_window).alias("valid_to"),
    )


def build_reports_as_of(
    incidents: DataFrame, history: DataFrame, as_of: date
) -> dict[str, DataFrame]:
    """Build the area and status reports using the labels valid on ``as_of``.

    ``history`` comes from :func:`build_label_history`. A code with no label on that date falls back
    to its most frequent label in the extract, so every row is counted once.
    """
    report_dimensions = (AREA, PREMIS, CRIME, STATUS)
    grains = (BY_AREA_PREMIS, BY_CRIME_STATUS)
    counts = count_sets(
        incidents, [*(dimension.columns for dimension in report_dimensions), *grains]
    )
    as_of_filter = f"valid_from <= DATE '{as_of}' AND (valid_to IS NULL OR valid_to > DATE '{as_of}')"
    history = stage(history.filter(as_of_filter))
    dimensions = {}
    for dimension in report_dimensions:
        code, label = dimension.columns
        fallback_labels = (
            counts[dimension.columns]
            .groupBy(code)
            .agg(most_frequent(label).alias("usual"))
        )
        as_of_labels = history.filter(col("dimension") == dimension.name)
        joined = fallback_labels.join(
            as_of_labels, col(code).cast("string") == col("code"), "left"
        )
        dimensions[dimension.table] = joined.select(
            code, coalesce("label", "usual").alias(label)
        )
    star = Star(fact_rows(incidents), dimensions, counts)
    return {
        "case_per_area_premis": case_per_area_premis(star),
        "crime_cases_status": crime_cases_status(star),
    }


def build_status_periods(feed: DataFrame) -> DataFrame:
    """Return the periods during which each case stayed in one status or was withdrawn."""
    status = when(~col("withdrawn"), col("case_status_code"))
    events = get_case_versions(feed).withColumn("case_status_code", status)
    periods = runs(events, "case_id", VERSION_ORDER, ["withdrawn", "case_status_code"])
    return periods.withColumnsRenamed({"run": "period", "n": "n_records"})


def status_transitions(feed: DataFrame) -> DataFrame:
    """Count each state transition and compute the mean hours spent in the source state."""
    periods = stage(build_status_periods(feed))
    hours = seconds_between(col("valid_from"), col("valid_to")) / 3600
    from_periods = periods.filter("valid_to IS NOT NULL").select(
        "case_id",
        (col("period") + 1).alias("period"),
        col("withdrawn").alias("from_withdrawn"),
        col("case_status_code").alias("from_status"),
        hours.alias("hours"),
    )
    to_periods = periods.filter("period > 1").selectExpr(
        "case_id",
        "period",
        "withdrawn AS to_withdrawn",
        "case_status_code AS to_status",
    )
    return (
        from_periods.join(to_periods, ["case_id", "period"])
        .groupBy("from_withdrawn", "from_status", "to_withdrawn", "to_status")
        .agg(count("*").alias("n"), avg("hours").alias("mean_hours"))
    )


def status_at_month_ends(incidents: DataFrame, feed: DataFrame) -> DataFrame:
    """Count cases per status as known at the end of each month in which records arrived.

    Counts are running totals of status deltas, so no monthly snapshots are materialized and the
    extract is scanned once regardless of the number of months.
    """
    month_end = last_day(to_date("received_at"))
    changes = _get_monthly_version_changes(
        get_case_versions(feed).withColumn("since", month_end)
    )
    deltas = _compute_status_deltas(incidents, changes)
    status_window = Window.partitionBy("case_status_code").orderBy("since")
    running_totals = sum_by(deltas, "case_status_code", "since").withColumns(
        {
            "n": F.sum("n").over(status_window),
            "until": lead("since").over(status_window),
        }
    )
    # There is at most one value per calendar month, so the month ends fit in a single array.
    validity_filter = (
        "day -> day >= coalesce(since, day) AND (until IS NULL OR day < until)"
    )
    return (
        running_totals.filter("n > 0")
        .withColumn("month_ends", feed.agg(collect_set(month_end)).scalar())
        .selectExpr(
            f"explode(filter(month_ends, {validity_filter})) AS as_of",
            "case_status_code",
            "n",
        )
    )


def correction_audit(incidents: DataFrame, feed: DataFrame) -> DataFrame:
    """Summarize, per column, how current case versions differ from their rows in the extract."""
    columns = [column for column in INCIDENT_COLUMNS if column != "case_id"]
    current = get_current_cases(feed).selectExpr(
        "case_id", *(f"{c} AS new_{c}" for c in columns)
    )
    outcomes = ", ".join(f"""struct(
            '{column}' AS column_name,
            count_if({column} <=> new_{column}) AS same,
            count_if({column} IS NULL AND new_{column} IS NOT NULL) AS filled,
            count_if({column} IS NOT NULL AND new_{column} IS NULL) AS cleared,
            count_if({column} <> new_{column}) AS altered
        )""" for column in columns)
    joined = lookup(incidents, stage(current), ["case_id"], "inner")
    return joined.selectExpr(f"array({outcomes}) AS outcomes").select(
        inline("outcomes")
    )


def code_drift(incidents: DataFrame, feed: DataFrame) -> DataFrame:
    """Measure the drift in code frequencies between the extract and the feed."""
    records = exclude_withdrawn(feed).select("record_id", *CODE_COLUMNS).distinct()
    baseline, current = (
        compute_frequencies(df, CODE_COLUMNS) for df in (incidents, records)
    )
    return compute_drift(baseline, current, CODE_COLUMNS)


def _compute_status_deltas(incidents: DataFrame, changes: DataFrame) -> DataFrame:
    """Return status count deltas effective from month end ``since``, null for the baseline."""

    def build_delta(status: str, since: Column, n: Column) -> dict[str, Column]:
        return {"case_status_code": col(status), "since": since, "n": n}

    since, n = col("since"), col("n")
    first_changes = changes.filter("before IS NULL").select("case_id", "since")
    extract_counts = count_by(
        lookup(incidents, first_changes, ["case_id"]), "case_status_code", "since"
    )
    baseline = build_delta("case_status_code", lit(None), n)
    superseded = build_delta("case_status_code", since, when(since.isNotNull(), -n))
    increment = build_delta(
        "after.case_status_code", since, when(~col("after.withdrawn"), 1)
    )
    decrement = build_delta(
        "before.case_status_code", since, when(~col("before.withdrawn"), -1)
    )
    deltas = unpivot_rows(extract_counts, [baseline, superseded]).unionByName(
        unpivot_rows(changes, [increment, decrement])
    )
    return deltas.filter(n.isNotNull())


def _get_monthly_version_changes(records: DataFrame) -> DataFrame:
    """Return each case's latest known version ``before`` and ``after`` each month it appears in."""
    version_columns = (*VERSION_ORDER, "withdrawn", "case_status_code")
    keys = ("case_id", "since")
    monthly = latest(records.select(*keys, *version_columns), keys, VERSION_ORDER)
    case_window = Window.partitionBy("case_id").orderBy("since")
    latest_versions = monthly.select(
        *keys, F.max(struct(*version_columns)).over(case_window).alias("after")
    )
    return stage(latest_versions.withColumn("before", lag("after").over(case_window)))
