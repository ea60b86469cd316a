"""Cluster incident locations into compact zones with weighted k-means.

Incidents are pre-aggregated to the centroids of small grid cells, weighted by row count. Every row
contributes, but the table is scanned once and the cost per iteration is bounded by the grid size.

Centroids are initialized with k-means||: a few passes sample candidates in proportion to their
error. The candidates are then weighted by their assigned rows and reduced to the number of zones.

MLlib's k-means is unsuitable here: it ignores weights during initialization, so it places most
initial centroids in the many cells that contain a single outlier.
"""

import math
import warnings
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrow_udf,
    col,
    collect_list,
    count,
    expr,
    get,
    lit,
    log,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from casemart.functions.geo import (
    CELL_COLUMNS,
    POINT_COLUMNS,
    grid_cell,
    has_valid_coordinates,
)
from casemart.operators.counting import sum_by
from casemart.workspace import stage

Point = tuple[float, float]

CELLS_PER_DEGREE = 512
SEEDING_PASSES = 4
CANDIDATES_PER_ZONE = 8
DRAWS_PER_SEED = 20
# Convergence threshold for the relative decrease in error between iterations.
TOLERANCE = 0.005


def fit_centroids(
    incidents: DataFrame, num_zones: int = 24, seed: int = 1, max_iterations: int = 100
) -> list[Point]:
    """Fit up to ``num_zones`` centroids, sorted by (latitude, longitude). Warn if not converged."""
    binned_points = incidents.filter(has_valid_coordinates()).withColumns(
        {**grid_cell(CELLS_PER_DEGREE), "n": lit(1)}
    )
    cells = stage(binned_points.groupBy(*CELL_COLUMNS).agg(*_weighted_centroid_aggs()))
    centroids = _init_centroids(
        _sample_candidates(cells, num_zones, seed), num_zones, seed
    )
    error = math.inf
    for _ in range(max_iterations):
        by_centroid = assign_zones(cells, centroids).groupBy("centre")
        updated_zones = by_centroid.agg(
            *_weighted_centroid_aggs(), F.sum("squared_error").alias("error")
        ).collect()
        centroids = sorted((zone.latitude, zone.longitude) for zone in updated_zones)
        previous_error = error
        error = sum(zone.error for zone in updated_zones)
        if error >= previous_error * (1 - TOLERANCE):
            return centroids
    warnings.warn(
        f"The zones did not converge in {max_iterations} iterations", stacklevel=2
    )
    return centroids


def assign_zones(incidents: DataFrame, centroids: Sequence[Point]) -> DataFrame:
    """Filter to valid coordinates and add the nearest ``centre`` index and ``squared_error``."""
    distances_sql = ", ".join(
        f"pow(latitude - {latitude!r}D, 2) + pow(longitude - {longitude!r}D, 2)"
        for latitude, longitude in centroids
    )
    return (
        incidents.filter(has_valid_coordinates())
        .withColumn("_distances", expr(f"array({distances_sql})").cast("array<double>"))
        .withColumn("squared_error", array_min("_distances"))
        .withColumn(
            "centre", expr("int(array_position(_distances, squared_error)) - 1")
        )
        .drop("_distances")
    )


def summarize_zones(incidents: DataFrame, centroids: Sequence[Point]) -> DataFrame:
    """Return non-empty zones, numbered from 1, with centroid, row count and total squared error."""
    centroid_array = lit([list(centroid) for centroid in centroids]).cast(
        "array<array<double>>"
    )
    zone_stats = (
        assign_zones(incidents, centroids)
        .groupBy("centre")
        .agg(count("*").alias("n"), F.sum("squared_error").alias("squared_error"))
        .withColumn("point", get(centroid_array, "centre"))
    )
    sorted_zones = zone_stats.agg(sort_array(collect_list(struct("*"))).alias("zones"))
    return sorted_zones.select(posexplode("zones").alias("place", "found")).selectExpr(
        "place + 1 AS zone",
        "found.point[0] AS centre_latitude",
        "found.point[1] AS centre_longitude",
        "found.n",
        "found.squared_error",
    )


def _weighted_centroid_aggs() -> list[Column]:
    """Return aggregate expressions for a group's weighted centroid and total weight."""
    means = [
        (F.sum(col(axis) * col("n")) / F.sum("n")).alias(axis) for axis in POINT_COLUMNS
    ]
    return [*means, F.sum("n").alias("n")]


def _sample_candidates(cells: DataFrame, num_zones: int, seed: int) -> np.ndarray:
    """Take a bounded weighted sample of cells in Spark, as (latitude, longitude, assigned rows)."""
    candidates, weighted_cells = np.zeros((0, 2)), cells.withColumn("weight", col("n"))
    for pass_index in range(SEEDING_PASSES):
        uniform = (
            pmod(xxhash64(*CELL_COLUMNS, lit(seed), lit(pass_index)), 2**40) + 1
        ) / 2**40
        ranked_cells = weighted_cells.filter("weight > 0").orderBy(
            -log(uniform) / col("weight"), *CELL_COLUMNS
        )
        sample = ranked_cells.select(*POINT_COLUMNS).take(
            CANDIDATES_PER_ZONE * num_zones
        )
        if not sample:
            break
        candidates = np.vstack([candidates, sample])
        weighted_cells = cells.withColumn("nearest", _find_nearest_point(candidates))
        weighted_cells = weighted_cells.withColumn(
            "weight", expr("n * nearest.squared_error")
        )
    candidate_counts = (
        sorted(sum_by(weighted_cells, "nearest.place").collect())
        if len(candidates)
        else []
    )
    return np.array([(*candidates[index], n) for index, n in candidate_counts])


def _find_nearest_point(points: np.ndarray) -> Column:
    """Return a struct of the nearest point's index (``place``) and its ``squared_error``."""

    @arrow_udf("place long, squared_error double")
    def find_nearest(latitudes: pa.Array, longitudes: pa.Array) -> pa.Array:
        ys = latitudes.to_numpy()
        xs = longitudes.to_numpy()
        nearest_indices = np.zeros(len(ys), np.int64)
        min_errors = np.full(len(ys), np.inf)
        for index, (y, x) in enumerate(points):
            errors = (ys - y) ** 2 + (xs - x) ** 2
            nearest_indices[errors < min_errors] = index
            min_errors = np.minimum(min_errors, errors)
        return pa.StructArray.from_arrays(
            [nearest_indices, min_errors], ["place", "squared_error"]
        )

    return find_nearest.asNondeterministic()(*POINT_COLUMNS)


def _init_centroids(candidates: np.ndarray, num_zones: int, seed: int) -> list[Point]:
    """Run greedy k-means++: sample by weighted error and keep the point that reduces it most."""
    if not len(candidates):
        return []
    points = candidates[:, :2]
    weights = candidates[:, 2]
    rng, centroids = np.random.default_rng(seed), []
    min_errors = np.full(len(candidates), np.inf)
    sampling_weights = weights
    while len(centroids) < num_zones and sampling_weights.any():
        sample = points[
            rng.choice(
                len(candidates),
                DRAWS_PER_SEED,
                p=sampling_weights / sampling_weights.sum(),
            )
        ]
        trial_errors = np.minimum(
            min_errors, ((sample[:, None] - points) ** 2).sum(axis=2)
        )
        best_index = np.argmin(trial_errors @ weights)
        centroids.append(tuple(sample[best_index].tolist()))
        min_errors = trial_errors[best_index]
        sampling_weights = min_errors * weights
    return centroids
