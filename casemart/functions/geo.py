"""Coordinates and spatial grids. Points are specified as (latitude, longitude) column names."""

from pyspark.sql import Column
from pyspark.sql.functions import col, floor

POINT_COLUMNS = ("latitude", "longitude")
CELL_COLUMNS = ("cell_y", "cell_x")


def has_valid_coordinates(point_columns: tuple[str, str] = POINT_COLUMNS) -> Column:
    """Check that coordinates are in range and not (0, 0), which means unknown. Never null."""
    latitude, longitude = map(col, point_columns)
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    is_nonzero = (latitude != 0) | (longitude != 0)
    return latitude.isNotNull() & longitude.isNotNull() & in_range & is_nonzero


def grid_cell(
    cells_per_degree: int, point_columns: tuple[str, str] = POINT_COLUMNS
) -> dict[str, Column]:
    """Return the cell indices of valid coordinates in a square grid, keyed by column name."""
    return {
        name: floor(col(axis) * cells_per_degree).cast("int")
        for name, axis in zip(CELL_COLUMNS, point_columns)
    }
