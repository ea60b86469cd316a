"""Data quality checks that validate raw rows against the star schema's assumptions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collate,
    concat_ws,
    count_if,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    nullif,
    regexp_replace,
    split,
    trim,
    upper,
    when,
)

from casemart.functions.geo import has_valid_coordinates
from casemart.model import DIMENSIONS, FACT_TABLE, MAX_AGE, TABLE_KEYS
from casemart.operators.counting import count_by, most_frequent, total
from casemart.operators.joins import lookup, sparse_lookup
from casemart.operators.reshaping import reindex_summary
from casemart.plans.loading import Screened, write_screened
from casemart.plans.profiling import check_key_uniqueness
from casemart.plans.star import unpivot_dimensions, with_date
from casemart.workspace import stage

REQUIRED_CODES = ("area_code", "crime_code", "premis_code", "case_status_code")
INCIDENT_NATURAL_KEY = (
    "date",
    "latitude",
    "longitude",
    "crime_code",
    "premis_code",
    "victim_age",
    "victim_sex",
    "victim_descent_code",
)

_DIMENSION_NAMES = tuple(dimension.name for dimension in DIMENSIONS)


def validate(incidents: DataFrame, path: str) -> Screened:
    """Write the rows that pass every rule, and quarantine the rest with their ``failed_rules``."""
    duplicate_ids = find_duplicate_case_ids(incidents).withColumn(
        "is_repeated", lit(True)
    )
    failed_rules = concat_ws(
        ",",
        *(
            when(condition, rule)
            for rule, condition in _build_validation_rules().items()
        ),
    )
    validated = (
        sparse_lookup(with_date(incidents), duplicate_ids, ["case_id"])
        .select(*incidents.columns, failed_rules.alias("failed_rules"))
        .withColumn("failed_rules", split(nullif("failed_rules", lit("")), ","))
    )
    screened = write_screened(validated, isnull("failed_rules"), path)
    return Screened(screened.accepted.drop("failed_rules"), screened.quarantined)


def summarize_validation(screened: Screened) -> DataFrame:
    """Count failed and passed rows for each :func:`validate` rule, plus an overall 'any' row."""
    rows = screened.quarantined.unionByName(screened.accepted, allowMissingColumns=True)
    failures = {
        rule: count_if(array_contains("failed_rules", rule))
        for rule in _build_validation_rules()
    }
    failures["any"] = F.count("failed_rules")
    return (
        rows.agg(
            F.count("*").alias("n"),
            *(count.alias(rule) for rule, count in failures.items()),
        )
        .unpivot("n", list(failures), "rule", "failed")
        .selectExpr("rule", "failed", "n - failed AS passed")
    )


def find_duplicate_cases(incidents: DataFrame) -> DataFrame:
    """Return duplicate case IDs with their row count, distinct version count and differing columns.

    Duplicates are identified from ``case_id`` alone, so only their rows are compared in full.
    """
    duplicate_rows = sparse_lookup(
        incidents, find_duplicate_case_ids(incidents), ["case_id"], "semi"
    )
    diff_exprs = ", ".join(
        f"if(min({c}) <> max({c}) OR count({c}) BETWEEN 1 AND count(*) - 1, '{c}', NULL)"
        for c in incidents.columns
        if c != "case_id"
    )
    return (
        count_by(duplicate_rows, *incidents.columns)
        .groupBy("case_id")
        .agg(
            F.sum("n").alias("n_rows"),
            F.count("*").alias("n_versions"),
            expr(f"concat_ws(',', {diff_exprs})").alias("differing"),
        )
    )


def find_duplicate_filings(incidents: DataFrame) -> DataFrame:
    """Find incidents filed under multiple case IDs, which are double-counted in every report.

    Rows are matched on the natural key: date, exact coordinates, offence, premises and victim.
    Returns one row per incident and case ID, with its row count in ``n_rows``.
    """
    eligible = with_date(incidents).dropna(subset=["case_id", "crime_code", "date"])
    geolocated = stage(
        eligible.filter(has_valid_coordinates()).select(
            *INCIDENT_NATURAL_KEY, "case_id"
        )
    )
    id_bounds = F.min("case_id").alias("first_case_id"), F.max("case_id").alias("last")
    duplicate_keys = (
        geolocated.groupBy(*INCIDENT_NATURAL_KEY)
        .agg(*id_bounds)
        .filter("first_case_id < last")
        .drop("last")
    )
    duplicate_rows = lookup(
        geolocated, stage(duplicate_keys), INCIDENT_NATURAL_KEY, "inner", null_safe=True
    )
    filings = stage(
        count_by(duplicate_rows, *duplicate_rows.columns).withColumnRenamed(
            "n", "n_rows"
        )
    )
    case_counts = count_by(filings, *INCIDENT_NATURAL_KEY).withColumnRenamed(
        "n", "n_cases"
    )
    return lookup(filings, case_counts, INCIDENT_NATURAL_KEY, null_safe=True)


def check_primary_keys(incidents: DataFrame) -> DataFrame:
    """Check uniqueness of the case ID in the fact table and of the code in each dimension."""
    pairs = unpivot_dimensions(incidents).distinct()
    code_checks = check_key_uniqueness(pairs, "code", by=["dimension"])
    dimension_checks = (
        reindex_summary(code_checks, "dimension", _DIMENSION_NAMES)
        .fillna(0)
        .fillna(True)
    )
    fact_check = check_key_uniqueness(incidents, "case_id")
    key_by_table = map_from_arrays(
        lit(list(TABLE_KEYS)), lit(list(TABLE_KEYS.values()))
    )
    return (
        fact_check.select(lit(FACT_TABLE).alias("table_name"), "*")
        .union(
            dimension_checks.selectExpr(
                "concat('dim_', dimension)", *fact_check.columns
            )
        )
        .select(
            "table_name",
            key_by_table[col("table_name")].alias("key_column"),
            *fact_check.columns,
        )
    )


def find_dimension_conflicts(incidents: DataFrame) -> DataFrame:
    """Find code-label pairs that aren't one-to-one, with the first and last date they occur."""
    entries = unpivot_dimensions(with_date(incidents), keep=["date"]).filter(
        "code IS NOT NULL"
    )
    pairs = entries.groupBy("dimension", "code", "label").agg(
        F.count("*").alias("n"),
        F.min("date").alias("first_day"),
        F.max("date").alias("last_day"),
    )
    labels_per_code = F.count("*").over(Window.partitionBy("dimension", "code"))
    codes_per_label = greatest(
        F.count("label").over(Window.partitionBy("dimension", "label")), lit(1)
    )
    return pairs.select(
        "dimension",
        "code",
        "label",
        labels_per_code.alias("labels_of_code"),
        codes_per_label.alias("codes_of_label"),
        "n",
        "first_day",
        "last_day",
    ).filter("labels_of_code > 1 OR codes_of_label > 1")


def find_label_variants(incidents: DataFrame) -> DataFrame:
    """Find labels that differ from their code's most frequent one and classify the ``difference``.

    'missing', 'spacing', 'case', 'unicode_form' and 'cut' (truncated) can be fixed automatically.
    'other' may be a genuine rename and needs manual review.
    """
    pair_counts = count_by(
        unpivot_dimensions(incidents).filter("code IS NOT NULL"),
        "dimension",
        "code",
        "label",
    )
    canonical_labels = pair_counts.groupBy("dimension", "code").agg(
        most_frequent("label").alias("usual_label")
    )
    label, canonical_label = (
        trim(regexp_replace(column, r"[\s\p{Z}]+", " "))
        for column in ("label", "usual_label")
    )
    difference = (
        when(label.isNull() | (label == ""), "missing")
        .when(label == canonical_label, "spacing")
        .when(upper(label) == upper(canonical_label), "case")
        .when(
            collate(label, "UNICODE") == collate(canonical_label, "UNICODE"),
            "unicode_form",
        )
        .when(canonical_label.startswith(label), "cut")
        .otherwise("other")
    )
    return (
        pair_counts.join(canonical_labels, ["dimension", "code"])
        .filter("NOT label <=> usual_label")
        .select(
            "dimension",
            "code",
            "usual_label",
            "label",
            difference.alias("difference"),
            "n",
        )
    )


def audit_dimension_lookups(incidents: DataFrame) -> DataFrame:
    """Count the fact rows that would be unmatched or fan out when joined to each dimension.

    The result is derived from code-label pair counts, without joining the fact table.
    """
    pair_counts = count_by(unpivot_dimensions(incidents), "dimension", "code", "label")
    code_counts = pair_counts.groupBy("dimension", "code").agg(
        F.sum("n").alias("n"),
        total("n", isnotnull("label")).alias("labelled"),
        F.count("code").alias("matches"),
    )
    matches = col("matches")
    audit = code_counts.groupBy("dimension").agg(
        total("n").alias("fact_rows"),
        total("n", matches == 0).alias("unmatched_rows"),
        total("labelled", matches == 0).alias("lost_labels"),
        total("n", matches > 1).alias("multiplied_rows"),
        total(col("n") * greatest(matches, lit(1))).alias("joined_rows"),
    )
    return reindex_summary(audit, "dimension", _DIMENSION_NAMES).fillna(0)


def find_duplicate_case_ids(incidents: DataFrame) -> DataFrame:
    """Return the case IDs found in multiple rows, reading only that column. The result is staged."""
    counts = count_by(incidents.filter("case_id IS NOT NULL"), "case_id")
    return stage(counts.filter("n > 1").select("case_id"))


def _build_validation_rules() -> dict[str, Column]:
    """Map each rule name to its failure condition. A null condition counts as a pass."""
    return {
        "no_case_id": isnull("case_id"),
        "repeated_case_id": col("is_repeated"),
        "no_day": isnull("date"),
        "no_code": greatest(*map(isnull, REQUIRED_CODES)),
        "bad_age": ~col("victim_age").between(0, MAX_AGE),
        "no_location": ~has_valid_coordinates(),
    }
