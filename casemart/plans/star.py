"""Split denormalized incidents into a fact table and seven dimensions, and join them back.

A dimension holds every distinct (code, label) pair, not one row per code. Joins therefore fan out
for a code with multiple labels, and a null code matches no label. ``plans.integrity`` measures
these effects and ``plans.keys`` builds star schemas that avoid them.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, month, year

from casemart.functions.dates import (
    date_key,
    date_names,
    date_parts,
    date_from_key,
    parse_date,
)
from casemart.model import (
    DATE_TABLE,
    DIMENSIONS,
    FACT_COLUMNS,
    FACT_TABLE,
    LABEL_COLUMNS,
    TABLE_KEYS,
    Dimension,
)
from casemart.operators.counting import ColumnSet, count_by, count_sets
from casemart.operators.joins import lookup_all
from casemart.operators.reshaping import unpivot_rows
from casemart.workspace import stage

DATE_COLUMNS = (
    "date",
    "date_key",
    "year",
    "month",
    "day",
    "day_of_week",
    "month_name",
    "quarter",
)


@dataclass(frozen=True)
class Star:
    """A star schema: a fact table, its dimensions by table name, and any precomputed counts.

    Reports that use only the precomputed counts don't need the fact table.
    """

    fact: DataFrame | None
    dimensions: Mapping[str, DataFrame]
    summaries: Mapping[ColumnSet, DataFrame] = field(default_factory=dict)

    @classmethod
    def of(cls, tables: Mapping[str, DataFrame]) -> "Star":
        """Create a star schema from stored tables, keyed by table name."""
        dimensions = {
            name: table for name, table in tables.items() if name != FACT_TABLE
        }
        return cls(tables[FACT_TABLE], dimensions)

    @property
    def tables(self) -> dict[str, DataFrame]:
        return {**self.dimensions, FACT_TABLE: self.fact}

    @property
    def sorted_tables(self) -> dict[str, DataFrame]:
        """All tables, with the dimensions sorted for publishing."""
        sorted_dimensions = {
            name: self.sorted_dimension(name) for name in self.dimensions
        }
        return {**sorted_dimensions, FACT_TABLE: self.fact}

    def sorted_dimension(self, name: str) -> DataFrame:
        """Return a dimension sorted by code and label, or by date and date key."""
        dimension = self.dimensions[name]
        return dimension.orderBy(*dimension.columns[:2])

    def labelled_counts(self, grain: ColumnSet) -> DataFrame:
        """Count fact rows at the given grain and add the attributes of its dimension keys.

        Aggregating before joining leaves one row per group, which avoids skew from hot keys.
        """
        counts = (
            self.summaries[grain]
            if grain in self.summaries
            else count_by(self.fact, *grain)
        )
        for dimension in DIMENSIONS:
            if dimension.code in grain:
                counts = counts.join(
                    self.dimensions[dimension.table], dimension.code, "left"
                )
        if "date_key" in grain:
            # Derive the attributes from the key to avoid reading the date dimension.
            counts = _with_calendar(counts)
        return counts

    def labelled_rows(self, *tables: str) -> DataFrame:
        """Enrich every fact row with attributes from the named dimensions (all by default)."""
        names = tables or self.dimensions
        return lookup_all(
            self.fact, [(self.dimensions[n], [TABLE_KEYS[n]]) for n in names]
        )


def with_date(
    rows: DataFrame, date_format: str | None = None, *, strict: bool = False
) -> DataFrame:
    """Add a ``date`` column parsed from ``date_occured``.

    An existing ``date`` column is preserved, so calling this first sets the format for any job.
    """
    if "date" in rows.columns:
        return rows
    return rows.withColumn(
        "date", parse_date(col("date_occured"), date_format, strict=strict)
    )


def with_month(rows: DataFrame) -> DataFrame:
    """Add ``year`` and ``month`` columns derived from each row's date."""
    return with_date(rows).withColumns({"year": year("date"), "month": month("date")})


def fact_rows(rows: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the fact columns and any extra columns, without filtering or cleaning rows."""
    keyed_rows = with_date(rows).withColumn("date_key", date_key(col("date")))
    return keyed_rows.select(*FACT_COLUMNS, *extra_columns)


def build_code_dimension(rows: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the dimension's distinct (code, label) pairs, including nulls."""
    return rows.select(*dimension.columns).distinct()


def build_code_dimensions(rows: DataFrame) -> dict[Dimension, DataFrame]:
    """Eagerly build all code dimensions in a single scan. See :func:`build_code_dimension`."""
    counts = count_sets(rows, [dimension.columns for dimension in DIMENSIONS])
    return {dimension: counts[dimension.columns].drop("n") for dimension in DIMENSIONS}


def build_date_dimension(rows: DataFrame) -> DataFrame:
    """Return the distinct dates, including null, with their calendar attributes."""
    return _with_calendar(fact_rows(rows).select("date_key").distinct()).select(
        *DATE_COLUMNS
    )


def build_star(incidents: DataFrame) -> Star:
    """Build a lazy star schema whose tables scan only their own columns. Best for one query."""
    return Star(fact_rows(incidents), _LazyDimensions(incidents))


def stage_star(incidents: DataFrame) -> Star:
    """Build a star schema on a staged copy, scanning the input and parsing its dates only once."""
    return build_star(stage(with_date(incidents).drop("date_occured")))


def precompute_star(incidents: DataFrame, grains: Sequence[ColumnSet] = ()) -> Star:
    """Build a star schema, eagerly computing its dimensions and counts at ``grains`` in one scan.

    A grain may also include columns of ``incidents`` that are not part of the star schema.
    """
    dimension_grains = [("date_key",), *(dimension.columns for dimension in DIMENSIONS)]
    extras = sorted(
        {name for grain in grains for name in grain} - {*FACT_COLUMNS, *LABEL_COLUMNS}
    )
    counts = count_sets(
        fact_rows(incidents, *LABEL_COLUMNS, *extras), [*dimension_grains, *grains]
    )
    dimensions = {
        DATE_TABLE: _with_calendar(counts[("date_key",)]).select(*DATE_COLUMNS),
        **{
            dimension.table: counts[dimension.columns].drop("n")
            for dimension in DIMENSIONS
        },
    }
    return Star(
        fact_rows(incidents), dimensions, {grain: counts[grain] for grain in grains}
    )


def unpivot_dimensions(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot each row's code dimensions into ``dimension``, ``code`` (string) and ``label``."""
    entries = (
        {
            "dimension": lit(d.name),
            "code": col(d.code).cast("string"),
            "label": col(d.label),
        }
        for d in DIMENSIONS
    )
    return unpivot_rows(rows, entries, keep)


def _with_calendar(df: DataFrame) -> DataFrame:
    date_col = col("date")
    dated_rows = df.withColumn("date", date_from_key(col("date_key")))
    return dated_rows.withColumns({**date_parts(date_col), **date_names(date_col)})


class _LazyDimensions(Mapping[str, DataFrame]):
    """A mapping of table names to dimensions that builds each query plan on access."""

    _BY_TABLE = {dimension.table: dimension for dimension in DIMENSIONS}

    def __init__(self, rows: DataFrame) -> None:
        self._rows = rows

    def __getitem__(self, name: str) -> DataFrame:
        if name == DATE_TABLE:
            return build_date_dimension(self._rows)
        return build_code_dimension(self._rows, self._BY_TABLE[name])

    def __iter__(self) -> Iterator[str]:
        return iter((DATE_TABLE, *self._BY_TABLE))

    def __len__(self) -> int:
        return len(self._BY_TABLE) + 1
