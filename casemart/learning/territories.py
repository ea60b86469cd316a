"""Predict areas from coordinates by plurality vote over a multi-resolution grid."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    min_by,
)

from casemart.functions.geo import (
    CELL_COLUMNS,
    POINT_COLUMNS,
    grid_cell,
    has_valid_coordinates,
)
from casemart.operators.counting import count_by, most_frequent, sum_by
from casemart.operators.joins import lookup
from casemart.workspace import stage

# The finest cells are about 200 m high. Cell size doubles at each level, up to one degree.
CELLS_PER_DEGREE = 512
LEVELS = 10
# Minimum rows to assign an area to a cell, so that one mislabeled row can't predict its own label.
MIN_VOTES = 3

_DISTRICT_COLUMNS = ("level", "district_y", "district_x")


def predict_areas(training: DataFrame, points: DataFrame) -> DataFrame:
    """Add ``predicted_area_code`` to valid points, using the finest cell with enough votes.

    Boundaries can have any shape, and their resolution adapts to the data density. Points far from
    all training rows fall back to the most frequent area.
    """
    labeled = training.filter(has_valid_coordinates() & isnotnull("area_code"))
    votes = stage(
        count_by(
            labeled.withColumns(grid_cell(CELLS_PER_DEGREE)), *CELL_COLUMNS, "area_code"
        )
    )
    top_areas = stage(
        sum_by(_explode_grid_levels(votes), *_DISTRICT_COLUMNS, "area_code")
        .filter(col("n") >= MIN_VOTES)
        .groupBy(*_DISTRICT_COLUMNS)
        .agg(most_frequent("area_code").alias("winner"))
    )
    fallback_area = sum_by(votes, "area_code").agg(most_frequent("area_code")).scalar()
    binned_points = points.withColumns(grid_cell(CELLS_PER_DEGREE))
    cell_predictions = stage(
        lookup(
            _explode_grid_levels(binned_points.select(*CELL_COLUMNS).distinct()),
            top_areas,
            _DISTRICT_COLUMNS,
            "inner",
        )
        .groupBy(*CELL_COLUMNS)
        .agg(min_by("winner", "level").alias("winner"))
    )
    return lookup(binned_points, cell_predictions, CELL_COLUMNS).select(
        *points.columns, coalesce("winner", fallback_area).alias("predicted_area_code")
    )


def count_by_point(incidents: DataFrame) -> DataFrame:
    """Count total rows and rows with a null area code for each valid coordinate pair."""
    return (
        incidents.filter(has_valid_coordinates())
        .groupBy(*POINT_COLUMNS)
        .agg(count("*").alias("n"), count_if(isnull("area_code")).alias("n_missing"))
    )


def _explode_grid_levels(cells: DataFrame) -> DataFrame:
    return cells.selectExpr(
        "*", f"explode(sequence(0, {LEVELS - 1})) AS level"
    ).selectExpr(
        "*",
        "shiftright(cell_y, level) AS district_y",
        "shiftright(cell_x, level) AS district_x",
    )
