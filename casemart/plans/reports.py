"""The five standard reports and additional aggregations over the star schema's dimension labels.

Reports group by label, so codes that share a label are combined. Ties are broken by label.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from casemart.model import REPORT_HEADERS
from casemart.operators.counting import (
    cube_counts,
    label_nulls,
    rollup_counts,
    sum_by,
    top_k,
)
from casemart.operators.reshaping import union_all
from casemart.plans.star import Star

BY_AREA_PREMIS = ("area_code", "premis_code")
_BY_CRIME = ("crime_code",)
_BY_DAY = ("date_key",)
BY_CRIME_STATUS = ("crime_code", "case_status_code")
_BY_VICTIM = ("victim_descent_code", "victim_sex", "victim_age")

# Grains of the pre-aggregated counts used by the standard reports; see ``precompute_star``.
REPORT_GRAINS = (BY_AREA_PREMIS, _BY_CRIME, _BY_DAY, BY_CRIME_STATUS, _BY_VICTIM)

# Labels that the victim report shows for subtotals and missing values.
VICTIM_TOTAL_LABELS = {
    "victim_descent": "TOTAL",
    "victim_sex": "TOTAL",
    "victim_age": "Total Age",
}
VICTIM_GROUPS = tuple(VICTIM_TOTAL_LABELS)


def case_per_area_premis(star: Star) -> DataFrame:
    """Count incidents per area and premises type, sorted by descending count within each area."""
    counts = sum_by(star.labelled_counts(BY_AREA_PREMIS), "area", "premis_description")
    return counts.orderBy("area", desc("n"), "premis_description")


def top_crimes(star: Star, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent offences."""
    return top_k(sum_by(star.labelled_counts(_BY_CRIME), "crime_description"), k)


def cases_per_year(star: Star) -> DataFrame:
    """Count incidents per year and month in chronological order, with undated incidents first."""
    return sum_by(star.labelled_counts(_BY_DAY), "year", "month").orderBy(
        "year", "month"
    )


def crime_cases_status(star: Star) -> DataFrame:
    """Count incidents per offence and case status."""
    label_cols = ("crime_description", "case_status_description")
    return sum_by(star.labelled_counts(BY_CRIME_STATUS), *label_cols).orderBy(
        *label_cols
    )


def victim_sex_age(star: Star) -> DataFrame:
    """Count victims by descent, sex and age with subtotals, sorted lexicographically.

    Missing values get the same label as subtotals, so labels can repeat. Use :func:`victim_cube`
    to distinguish them.
    """
    rolled_up = rollup_counts(star.labelled_counts(_BY_VICTIM), *VICTIM_GROUPS).drop(
        "level"
    )
    return label_nulls(rolled_up, VICTIM_TOTAL_LABELS).orderBy(*VICTIM_GROUPS, "n")


def build_standard_reports(star: Star) -> dict[str, DataFrame]:
    """Build the five standard reports, keyed by published name."""
    return {
        "case_per_area_premis": case_per_area_premis(star),
        "top10_crimes": top_crimes(star),
        "cases_per_year": cases_per_year(star),
        "crime_cases_status": crime_cases_status(star),
        "victim_sex_age": victim_sex_age(star),
    }


def union_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union reports into a common schema.

    The columns are ``report``, the grouping columns as strings (``label_1``, ...) and ``n``.
    """

    def normalize_schema(name: str, report: DataFrame) -> DataFrame:
        group_cols = enumerate(report.columns[:-1], 1)
        label_exprs = (
            f"string({column}) AS label_{position}" for position, column in group_cols
        )
        return report.selectExpr(f"'{name}' AS report", *label_exprs, "n")

    combined = union_all(
        normalize_schema(name, report) for name, report in reports.items()
    )
    return combined.select(*combined.drop("n").columns, "n")


def with_display_headers(report: DataFrame) -> DataFrame:
    """Rename a report's columns to their display headers."""
    return report.withColumnsRenamed(REPORT_HEADERS)


def calendar_rollup(star: Star) -> DataFrame:
    """Roll up incident counts by year, quarter and month, including the grand total."""
    return rollup_counts(star.labelled_counts(_BY_DAY), "year", "quarter", "month")


def victim_cube(star: Star) -> DataFrame:
    """Compute a cube of victim counts over descent, sex and age."""
    return cube_counts(star.labelled_counts(_BY_VICTIM), *VICTIM_GROUPS)


def weapons_per_crime(star: Star) -> DataFrame:
    """Count incidents per offence and weapon, with each weapon's share of the offence total."""
    counts = star.labelled_counts(("crime_code", "weapon_code"))
    share = col("n") / F.sum("n").over(Window.partitionBy("crime_description"))
    return sum_by(counts, "crime_description", "weapon").withColumn("share", share)


def area_status_totals(star: Star) -> DataFrame:
    """Count incidents per area and case status, with area subtotals and a citywide total."""
    counts = star.labelled_counts(("area_code", "case_status_code"))
    return rollup_counts(counts, "area", "case_status_description").fillna("TOTAL")


def victim_age_totals(star: Star) -> DataFrame:
    """Build the victim age pyramid: counts by sex and age, with marginal totals for both."""
    labels = {"victim_sex": "Total Sex", "victim_age": "Total Age"}
    return label_nulls(
        cube_counts(star.labelled_counts(tuple(labels)), *labels), labels
    )
