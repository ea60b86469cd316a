"""Propose a star schema for any wide table by profiling its columns."""

from dataclasses import astuple, dataclass
from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    octet_length,
    struct,
    zeroifnull,
)

from casemart.functions.dates import parse_date
from casemart.operators.dependencies import (
    Pair,
    compute_joint_counts,
    compute_dependency_strengths,
)
from casemart.operators.reshaping import create_literal_df
from casemart.plans.estimates import hash_for_sketch
from casemart.workspace import stage

# Real data is dirty, so accept approximate functional dependencies of at least this strength.
MIN_DEPENDENCY_STRENGTH = 0.9
MIN_DATE_SHARE = 0.9
# A column is a candidate fact key if its ratio of distinct values to rows exceeds this.
MIN_KEY_SHARE = 0.5
# A dimension only saves space if its values repeat, and rare values produce spurious dependencies.
MIN_ROWS_PER_VALUE = 5

FACT = "fact"
_DESIGN_SCHEMA = (
    "column_name string, data_type string, n_distinct long, "
    "table_name string, role string, determined_by string, strength double"
)


@dataclass(frozen=True)
class _ColumnProfile:
    name: str
    data_type: str
    rows: int
    filled: int
    distinct: int
    dates: int
    width: float

    @property
    def is_date(self) -> bool:
        return self.dates > 0 and self.dates >= MIN_DATE_SHARE * self.filled

    @property
    def is_measure(self) -> bool:
        return self.data_type.startswith(("double", "float", "decimal"))

    @property
    def repeats(self) -> bool:
        return 1 < self.distinct <= self.filled / MIN_ROWS_PER_VALUE


@dataclass(frozen=True)
class _ColumnAssignment:
    table_name: str
    role: str
    determined_by: str | None = None
    strength: float | None = None


def propose_star_schema(df: DataFrame) -> DataFrame:
    """Return one row per column with its proposed table and its ``role`` in that table.

    Fact roles are 'fact_key', 'measure' and 'fact_attribute'. Dimension roles are 'date',
    'dimension_key' and 'dimension_attribute'; the first two are also foreign keys in the fact.
    Dimension attributes list the key they are ``determined_by`` and the dependency's ``strength``.

    Statistics are collected in two scans. Assigning roles then needs one number per column pair.
    """
    profiles = _profile_columns(df)
    assignments = {}
    for column in profiles:
        if column.is_date:
            assignments[column.name] = _ColumnAssignment(f"dim_{column.name}", "date")
        elif column.is_measure:
            assignments[column.name] = _ColumnAssignment(FACT, "measure")
    discrete = [column for column in profiles if column.name not in assignments]
    candidate_keys = [
        column for column in discrete if column.distinct > MIN_KEY_SHARE * column.rows
    ]
    if candidate_keys:
        assignments[max(candidate_keys, key=lambda column: column.distinct).name] = (
            _ColumnAssignment(FACT, "fact_key")
        )
    dimension_candidates = [column for column in discrete if column.repeats]
    assignments |= _infer_dimensions(
        dimension_candidates, _find_strong_dependencies(df, dimension_candidates)
    )
    default = _ColumnAssignment(FACT, "fact_attribute")
    rows = [
        (c.name, c.data_type, c.distinct, *astuple(assignments.get(c.name, default)))
        for c in profiles
    ]
    return create_literal_df(df.sparkSession, rows, _DESIGN_SCHEMA)


def _profile_columns(df: DataFrame) -> list[_ColumnProfile]:
    summaries = []
    for name, data_type in df.dtypes:
        text = col(name).cast("string")
        # A bare four-digit value parses as a year, but is more likely to be a code.
        is_date = text.contains("-") & parse_date(text).isNotNull()
        may_be_date = data_type.startswith(("string", "date", "timestamp"))
        date_count = count_if(is_date) if may_be_date else lit(0)
        avg_width = (
            zeroifnull(avg(octet_length(name))) if data_type == "string" else lit(0.0)
        )
        distinct_count = hll_sketch_estimate(hll_sketch_agg(hash_for_sketch(name)))
        summaries.append(struct(count(name), distinct_count, date_count, avg_width))
    row_count, *column_stats = df.agg(count("*"), *summaries).first()
    return [
        _ColumnProfile(*column, row_count, *stats)
        for column, stats in zip(df.dtypes, column_stats)
    ]


def _find_strong_dependencies(
    df: DataFrame, candidates: list[_ColumnProfile]
) -> dict[Pair, float]:
    pairs = list(permutations([column.name for column in candidates], 2))
    if not pairs:
        return {}
    dependencies = compute_dependency_strengths(
        stage(compute_joint_counts(df, pairs))
    ).filter(col("strength") >= MIN_DEPENDENCY_STRENGTH)
    return {pairs[row.pair]: row.strength for row in dependencies.collect()}


def _infer_dimensions(
    candidates: list[_ColumnProfile], dependencies: dict[Pair, float]
) -> dict[str, _ColumnAssignment]:
    """Greedily form dimensions from each column and the unassigned columns it determines.

    Columns with the most dependents go first, so a hierarchy is keyed by its finest grain. When
    columns determine each other, such as a code and its label, the narrower one becomes the key.
    """

    def precedence(column: _ColumnProfile) -> tuple[int, float]:
        return (
            -sum(determinant == column.name for determinant, _ in dependencies),
            column.width,
        )

    assignments = {}
    for key in (column.name for column in sorted(candidates, key=precedence)):
        attributes = [
            name
            for determinant, name in dependencies
            if determinant == key and name not in assignments
        ]
        if key in assignments or not attributes:
            continue
        table_name = f"dim_{key.removesuffix('_code').removesuffix('_id')}"
        assignments[key] = _ColumnAssignment(table_name, "dimension_key")
        for name in attributes:
            assignments[name] = _ColumnAssignment(
                table_name, "dimension_attribute", key, dependencies[key, name]
            )
    return assignments
