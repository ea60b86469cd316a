"""Spatial queries: grid counts, frequent locations, hotspots, near repeats and incident series."""

from pyspark.sql import DataFrame, SparkSession

from casemart.plans import spatial
from casemart.plans.star import fact_rows
from casemart.queries.shared_sql import (
    INCIDENTS_WITH_DATES,
    FACT_SELECT_LIST,
    HAS_VALID_COORDINATES,
)
from casemart.sources.tables import read_incidents


def _gridded_sql(cells_per_degree: int) -> str:
    return f"""(
        SELECT *, floor(latitude * {cells_per_degree})::int AS cell_y,
            floor(longitude * {cells_per_degree})::int AS cell_x
        FROM {INCIDENTS_WITH_DATES} WHERE {HAS_VALID_COORDINATES}
    )"""


GRID_COUNTS_SQL = f"""
WITH cells AS (
    SELECT cell_y, cell_x, count(*) AS n, count(DISTINCT (latitude, longitude)) AS n_points
    FROM {_gridded_sql(100)} GROUP BY ALL
), leaders AS (
    SELECT cell_y, cell_x, crime_code, count(*) AS n
    FROM {_gridded_sql(100)} WHERE crime_code IS NOT NULL GROUP BY cell_y, cell_x, crime_code
    QUALIFY row_number() OVER (PARTITION BY cell_y, cell_x ORDER BY n DESC, crime_code) = 1
)
SELECT cells.*, crime_code AS top_crime_code, coalesce(leaders.n, 0) AS top_crime_n
FROM cells LEFT JOIN leaders USING (cell_y, cell_x)
"""


def grid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incident and location counts and the most frequent crime code per grid cell."""
    return spatial.grid_counts(read_incidents(spark, data_dir))


APPROX_FREQUENT_LOCATIONS_SQL = f"""
SELECT latitude, longitude, count(*) AS n, sum(count(*)) OVER ()::bigint AS total
FROM incidents WHERE {HAS_VALID_COORDINATES} GROUP BY latitude, longitude QUALIFY 1000 * n >= total
"""


def approx_frequent_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact locations that account for at least 0.1% of incidents with valid coordinates."""
    return spatial.find_frequent_locations(read_incidents(spark, data_dir))


def _extent_sql(cell_column: str) -> str:
    return f"""(
        SELECT (middle - reach) / 100 AS low, (middle + reach + 1) / 100 AS high
        FROM (
            SELECT middle, greatest(6 * quantile_disc(abs({cell_column} - middle), 0.5), 25) AS reach
            FROM (SELECT *, quantile_disc({cell_column}, 0.5) OVER () AS middle FROM {_gridded_sql(100)})
            GROUP BY middle
        )
    )"""


def _in_region_sql(y: str, x: str) -> str:
    return f"""abs({y}) <= 90 AND {y} BETWEEN (SELECT low FROM ys) AND (SELECT high FROM ys)
        AND abs({x}) <= 180 AND {x} BETWEEN (SELECT low FROM xs) AND (SELECT high FROM xs)"""


COORDINATE_REPAIR_SQL = f"""
WITH ys AS {_extent_sql("cell_y")}, xs AS {_extent_sql("cell_x")}, judged AS (
    SELECT *,
        CASE
            WHEN latitude IS NULL OR longitude IS NULL OR isnan(latitude) OR isnan(longitude)
                THEN 'missing'
            WHEN latitude = 0 AND longitude = 0 THEN 'placeholder'
            WHEN {_in_region_sql("latitude", "longitude")} THEN NULL
            WHEN {_in_region_sql("longitude", "latitude")} THEN 'swapped'
            WHEN {HAS_VALID_COORDINATES} THEN 'far_off'
            ELSE 'impossible'
        END AS fault
    FROM {INCIDENTS_WITH_DATES}
)
SELECT {FACT_SELECT_LIST}, fault AS coordinate_fault
FROM (
    SELECT * REPLACE (
        CASE WHEN fault = 'swapped' THEN longitude WHEN {HAS_VALID_COORDINATES} THEN latitude END AS latitude,
        CASE WHEN fault = 'swapped' THEN latitude WHEN {HAS_VALID_COORDINATES} THEN longitude END AS longitude
    )
    FROM judged
)
"""


def coordinate_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows with swapped coordinates fixed, invalid ones nulled and faults flagged."""
    repaired = spatial.repair_coordinates(read_incidents(spark, data_dir))
    return fact_rows(repaired, "coordinate_fault")


NEAR_REPEATS_SQL = f"""
WITH used AS MATERIALIZED (
    SELECT crime_code, date, cell_y, cell_x FROM {_gridded_sql(1000)}
    WHERE crime_code IS NOT NULL AND date IS NOT NULL
), reach AS (SELECT * REPLACE (unnest([cell_y - 1, cell_y, cell_y + 1]) AS cell_y) FROM used),
marked AS (
    SELECT crime_code, EXISTS (
        FROM reach WHERE crime_code = later.crime_code AND cell_y = later.cell_y
            AND abs(cell_x - later.cell_x) <= 1 AND later.date - date BETWEEN 1 AND 7
    ) AS is_repeat
    FROM used AS later
)
SELECT crime_code, count(*) AS n, count(*) FILTER (is_repeat) AS n_repeats, n_repeats / n AS share
FROM marked GROUP BY crime_code
"""


def near_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each crime type recurs nearby within a week (its near-repeat rate)."""
    return spatial.near_repeats(read_incidents(spark, data_dir))


def hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster dense grid cells into hotspots of arbitrary shape."""
    return spatial.find_hotspots(read_incidents(spark, data_dir))


def incident_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series of three or more cases of the same crime type linked in space and time."""
    return spatial.incident_series(read_incidents(spark, data_dir))
