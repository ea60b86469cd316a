"""Spatial analysis of incidents: grid aggregation, hotspots and near-repeat detection.

Rows are aggregated per grid cell first, so a dense location is reduced to one row and incidents
are never compared pairwise.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    expr,
    floor,
    greatest,
    isnan,
    isnotnull,
    isnull,
    lag,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from casemart.functions.geo import (
    CELL_COLUMNS,
    POINT_COLUMNS,
    grid_cell,
    has_valid_coordinates,
)
from casemart.operators.components import connected_components, replace_with_roots
from casemart.operators.counting import count_by, most_frequent, total
from casemart.operators.joins import lookup
from casemart.operators.skew import find_heavy_hitters
from casemart.plans.star import with_date
from casemart.session import get_shuffle_partitions
from casemart.workspace import stage

_DAYS_IN_CALENDAR = 3_652_059
# Block side length as a multiple of the search radius. Larger blocks replicate fewer rows across
# boundaries, but increase the number of rows that a single task must process.
_BLOCK_SIZE_FACTOR = 32


def grid_counts(incidents: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Compute the row count, distinct point count and most frequent offence per grid cell."""
    gridded = incidents.where(has_valid_coordinates()).withColumns(
        grid_cell(cells_per_degree)
    )
    grouping_sets = [[*CELL_COLUMNS, *POINT_COLUMNS], [*CELL_COLUMNS, "crime_code"]]
    counts = gridded.groupingSets(
        grouping_sets, *CELL_COLUMNS, *POINT_COLUMNS, "crime_code"
    ).agg(count("*").alias("n"))
    return counts.groupBy(*CELL_COLUMNS).agg(
        total("n", isnotnull("latitude")).alias("n"),
        count("latitude").alias("n_points"),
        most_frequent("crime_code").alias("top_crime_code"),
        expr("max(if(crime_code IS NULL, 0, n)) AS top_crime_n"),
    )


def find_frequent_locations(
    incidents: DataFrame, support_denominator: int = 1000
) -> DataFrame:
    """Find exact points shared by at least ``1 / support_denominator`` of validly located rows."""
    return find_heavy_hitters(
        incidents.where(has_valid_coordinates()), POINT_COLUMNS, support_denominator
    )


@dataclass(frozen=True)
class BoundingBox:
    """The (min, max) latitude and longitude ranges in which incidents are expected."""

    latitudes: tuple[float, float] = (-90.0, 90.0)
    longitudes: tuple[float, float] = (-180.0, 180.0)

    def holds(self, point_cols: tuple[str, str]) -> Column:
        latitude, longitude = map(col, point_cols)
        in_bounds = latitude.between(*self.latitudes) & longitude.between(
            *self.longitudes
        )
        return has_valid_coordinates(point_cols) & in_bounds


def estimate_bounding_box(
    incidents: DataFrame, mad_multiplier: int = 6, min_radius_degrees: float = 0.25
) -> BoundingBox:
    """Estimate a bounding box from the median and median absolute deviation (MAD) of each axis.

    The estimate is robust to outliers unless they are the majority. Coordinates are binned to
    0.01 degrees, so the histogram collected to the driver is bounded regardless of input size.
    """
    gridded = incidents.where(has_valid_coordinates()).withColumns(grid_cell(100))
    counts = count_by(
        gridded.unpivot([], list(CELL_COLUMNS), "axis", "step"), "axis", "step"
    ).toPandas()

    def compute_bounds(axis: str) -> tuple[float, float]:
        bins, n = counts.loc[counts["axis"] == axis, ["step", "n"]].to_numpy().T
        median = np.quantile(bins, 0.5, weights=n, method="inverted_cdf")
        mad = np.quantile(abs(bins - median), 0.5, weights=n, method="inverted_cdf")
        radius = max(mad_multiplier * mad, 100 * min_radius_degrees)
        return float(median - radius) / 100, float(median + radius + 1) / 100

    return (
        BoundingBox()
        if counts.empty
        else BoundingBox(*map(compute_bounds, CELL_COLUMNS))
    )


def repair_coordinates(
    incidents: DataFrame, bbox: BoundingBox | None = None
) -> DataFrame:
    """Correct swapped latitudes and longitudes, and set invalid coordinates to null.

    ``coordinate_fault`` is null inside ``bbox``, which defaults to :func:`estimate_bounding_box`.
    It is 'swapped' if only the swapped point is inside, and 'far_off' for any other valid point,
    which is left unchanged. 'missing', 'placeholder' and 'impossible' points become null.
    """
    bbox = bbox or estimate_bounding_box(incidents)
    swapped_cols = POINT_COLUMNS[::-1]
    fault_type = (
        when(bbox.holds(POINT_COLUMNS), None)
        .when(bbox.holds(swapped_cols), "swapped")
        .when(has_valid_coordinates(), "far_off")
        .when(
            greatest(*(isnull(axis) | isnan(axis) for axis in POINT_COLUMNS)), "missing"
        )
        .when(expr("latitude = 0 AND longitude = 0"), "placeholder")
        .otherwise("impossible")
    )
    is_swapped = col("coordinate_fault") == "swapped"
    repaired_cols = {
        axis: when(is_swapped, col(other_axis)).when(has_valid_coordinates(), col(axis))
        for axis, other_axis in zip(POINT_COLUMNS, swapped_cols)
    }
    return incidents.withColumn("coordinate_fault", fault_type).withColumns(
        repaired_cols
    )


def find_hotspots(
    incidents: DataFrame, cells_per_degree: int = 500, density_factor: int = 3
) -> DataFrame:
    """Cluster adjacent cells with at least ``density_factor`` times the mean count into hotspots.

    Each hotspot is identified by its minimum cell.
    """
    gridded = incidents.where(has_valid_coordinates()).withColumns(
        grid_cell(cells_per_degree)
    )
    cells = stage(count_by(gridded, *CELL_COLUMNS))
    n_cells, row_count = cells.agg(count("*"), total("n")).first()
    min_count = -(-density_factor * row_count // max(n_cells, 1))
    dense = cells.where(col("n") >= min_count).withColumn(
        "spot", _cell_id(cells_per_degree)
    )
    edges = _explode_to_squares(dense, cells_per_degree).select(
        col("spot").alias("a"),
        F.min("spot").over(Window.partitionBy("square")).alias("b"),
    )
    hotspot_cells = replace_with_roots(dense, connected_components(edges), "spot")
    hotspots = hotspot_cells.groupBy("spot").agg(
        F.min("cell_y").alias("hotspot_y"),
        F.min(struct(*CELL_COLUMNS))["cell_x"].alias("hotspot_x"),
        count("*").alias("hotspot_cells"),
        F.sum("n").alias("hotspot_n"),
    )
    return lookup(hotspot_cells, stage(hotspots), ["spot"]).drop("spot")


def near_repeats(
    incidents: DataFrame, cells_per_degree: int = 1000, days: int = 7
) -> DataFrame:
    """Compute the count and share of near-repeat incidents per offence.

    A near repeat occurs 1 to ``days`` days after the same offence in the same or an adjacent cell.
    """
    daily_counts = count_by(
        _with_cell_and_day(incidents, cells_per_degree),
        "crime_code",
        *CELL_COLUMNS,
        "day",
    )
    blocks = _partition_by_block(daily_counts, days).withColumn(
        "cell", _cell_id(cells_per_degree)
    )
    # The window and the first aggregation are keyed by block, so exploded rows are never shuffled.
    window = Window.partitionBy("block", "square", "crime_code").orderBy("day")
    previous_day = F.max("day").over(window.rangeBetween(Window.unboundedPreceding, -1))
    # A repeat can match in several squares, so group by its cell and day to deduplicate it.
    repeat_cols = {
        name: when(col("gap") <= days, col(name)) for name in ("cell", "day", "n")
    }
    in_first_square = col("square") == col("cell")
    return (
        _explode_to_squares(blocks, cells_per_degree)
        .withColumn("gap", col("day") - previous_day)
        .where("n > 0")
        .groupBy("block", "crime_code", repeat_cols["cell"], repeat_cols["day"])
        .agg(
            total("n", in_first_square).alias("n"),
            F.max(repeat_cols["n"]).alias("n_repeats"),
        )
        .groupBy("crime_code")
        .agg(total("n").alias("n"), total("n_repeats").alias("n_repeats"))
        .withColumn("share", col("n_repeats") / col("n"))
    )


def incident_series(
    incidents: DataFrame,
    cells_per_degree: int = 1000,
    days: int = 7,
    min_cases: int = 3,
) -> DataFrame:
    """Group incidents of the same offence into series using connected components.

    Incidents are linked if they are in the same or adjacent cells and at most ``days`` days apart.
    Within a square, linking each (cell, day) node to its predecessor yields the same components as
    linking all pairs.
    """
    node_id = _cell_id(cells_per_degree) * _DAYS_IN_CALENDAR + col("day")
    cases = incidents.where("case_id IS NOT NULL")
    gridded = _with_cell_and_day(cases, cells_per_degree)
    events = stage(
        gridded.select("case_id", "crime_code", *CELL_COLUMNS, "date", "day")
    )
    events = events.withColumn("series", node_id)
    nodes = events.select("crime_code", *CELL_COLUMNS, "day", "series").distinct()
    window = Window.partitionBy("square", "crime_code").orderBy("day", "series")
    edges = _explode_to_squares(nodes, cells_per_degree).select(
        "crime_code",
        col("series").alias("a"),
        lag("series").over(window).alias("b"),
        (col("day") - lag("day").over(window)).alias("gap"),
    )
    components = connected_components(
        edges.where(col("gap") <= days), within=["crime_code"]
    )
    series = replace_with_roots(events, components, "series", within=["crime_code"])
    return (
        series.groupBy("crime_code", "series")
        .agg(
            F.min("case_id").alias("first_case_id"),
            count_distinct("case_id").alias("n_cases"),
            count("*").alias("n_rows"),
            F.min("date").alias("first_day"),
            F.max("date").alias("last_day"),
        )
        .where(col("n_cases") >= min_cases)
        .drop("series")
    )


def _with_cell_and_day(incidents: DataFrame, cells_per_degree: int) -> DataFrame:
    """Add the grid cell columns and ``day``, the number of days since 0001-01-01.

    Rows that lack an offence, a date or valid coordinates are dropped.
    """
    valid_df = with_date(incidents).where("crime_code IS NOT NULL AND date IS NOT NULL")
    day = expr("datediff(date, DATE '0001-01-01')")
    return valid_df.where(has_valid_coordinates()).withColumns(
        {**grid_cell(cells_per_degree), "day": day}
    )


def _grid_row_stride(cells_per_degree: int) -> int:
    """Return the cells per grid row, plus a padding cell to prevent wrapping into the next row."""
    return 360 * cells_per_degree + 2


def _cell_id(cells_per_degree: int) -> Column:
    """Return a unique row-major cell ID, ordered by ``cell_y`` and then ``cell_x``."""
    return col("cell_y").cast("long") * _grid_row_stride(cells_per_degree) + col(
        "cell_x"
    )


def _partition_by_block(daily_counts: DataFrame, days: int) -> DataFrame:
    """Repartition counts per offence, cell and day by spatiotemporal ``block``.

    A row within one cell of another block, or up to ``days`` days before it, is replicated there as
    a halo row with ``n`` set to 0. Each block therefore holds all possible predecessors of its
    rows, and its size is bounded by its cells and days. Hash collisions are harmless: the colliding
    blocks are processed together.
    """
    days = min(max(days, 1), _DAYS_IN_CALENDAR)
    halo_ranges = {"cell_y": (-1, 1), "cell_x": (-1, 1), "day": (0, days)}
    replicated = daily_counts
    block_coords = []
    is_original = lit(True)
    for axis, (lower, upper) in halo_ranges.items():
        block_size, offset_col = _BLOCK_SIZE_FACTOR * upper, f"{axis}_step"
        first, base, last = (
            floor((col(axis) + shift) / block_size) for shift in (lower, 0, upper)
        )
        replicated = replicated.withColumn(
            offset_col, explode(sequence(first - base, last - base))
        )
        block_coords.append(base + col(offset_col))
        is_original &= col(offset_col) == 0
    block_id = xxhash64("crime_code", *block_coords)
    # Set the partition count explicitly, or AQE would coalesce partitions based on their size
    # before exploding to squares quadruples the rows.
    partitioned = replicated.repartition(
        get_shuffle_partitions(daily_counts.sparkSession), block_id
    )
    n = when(is_original, col("n")).otherwise(0)
    return partitioned.select(
        block_id.alias("block"), "crime_code", *CELL_COLUMNS, "day", n.alias("n")
    )


def _explode_to_squares(cells: DataFrame, cells_per_degree: int) -> DataFrame:
    """Explode each row into four, one for each 2x2 ``square`` of cells that contains its cell.

    Two cells are adjacent if and only if they share a square, so adjacency becomes a grouping key.
    """
    cell_id = _cell_id(cells_per_degree)
    stride = _grid_row_stride(cells_per_degree)
    lower_left_corners = array(
        cell_id, cell_id - 1, cell_id - stride, cell_id - stride - 1
    )
    return cells.withColumn("square", explode(lower_left_corners))
