import random
import re
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations

import pytest

from casemart.plans import spatial
from casemart.queries.spatial import hotspot_clusters, incident_series
from casemart.session import BROADCAST_BYTES, MAX_TASK_ROWS
from tests.brute_force import (
    get_grid_cell,
    find_connected_components,
    read_geolocated_rows,
    are_adjacent,
)
from tests.comparing import assert_rows_equal, get_query_plan
from tests.samples import create_incidents_df


@pytest.fixture(params=["medium_dir", "odd_dir", "odd_dir in small tasks"])
def data_dir(request, set_conf):
    fixture_name, *use_small_tasks = request.param.split()
    if use_small_tasks:
        set_conf(MAX_TASK_ROWS.name, 40)
        set_conf(BROADCAST_BYTES.name, 0)
    return request.getfixturevalue(fixture_name)


def make_incident(case_id, day_offset, north=0, east=0):
    """Build an incident row dated `day_offset` days after 2022-01-01.

    `north` and `east` are offsets in grid cells from a point just south-west of (0, 10).
    """
    return {
        "case_id": case_id,
        "crime_code": 1,
        "date_occured": str(date(2022, 1, 1) + timedelta(day_offset)),
        "latitude": (north - 0.5) / 1000,
        "longitude": 10 + (east - 0.5) / 1000,
    }


def test_hotspot_clusters_match_brute_force(spark, data_dir):
    counts = Counter(get_grid_cell(row, 500) for row in read_geolocated_rows(data_dir))
    row_count = counts.total()
    dense_cells = [
        cell for cell, n in counts.items() if n * len(counts) >= 3 * row_count
    ]
    clusters = find_connected_components(
        dense_cells,
        (pair for pair in combinations(dense_cells, 2) if are_adjacent(*pair)),
    )
    expected = [
        (
            *cell,
            counts[cell],
            *min(cluster),
            len(cluster),
            sum(map(counts.get, cluster)),
        )
        for cluster in clusters
        for cell in cluster
    ]

    assert expected
    assert_rows_equal(hotspot_clusters(spark, data_dir), expected)


def test_incident_series_match_brute_force(spark, data_dir):
    rows_by_crime = defaultdict(list)
    for row in read_geolocated_rows(data_dir):
        if None not in (row["case_id"], row["crime_code"], row["date"]):
            rows_by_crime[row["crime_code"]].append(
                (row["date"], get_grid_cell(row, 1000), row["case_id"])
            )

    def find_edges(rows):
        for i, (day, cell, _) in enumerate(rows):
            for j in range(i + 1, len(rows)):
                if (rows[j][0] - day).days > 7:
                    break
                if are_adjacent(cell, rows[j][1]):
                    yield i, j

    expected = []
    for crime, rows in rows_by_crime.items():
        rows.sort()
        for series in find_connected_components(range(len(rows)), find_edges(rows)):
            days, _, case_ids = zip(*(rows[index] for index in series))
            if (n_cases := len(set(case_ids))) >= 3:
                expected.append(
                    (crime, min(case_ids), n_cases, len(case_ids), min(days), max(days))
                )

    assert expected
    assert_rows_equal(incident_series(spark, data_dir), expected)


def test_incident_series_link_transitively_within_thresholds(spark):
    chain = [
        make_incident(step, 7 * step, north=step, east=-step) for step in range(100)
    ]
    too_late = make_incident(100, 7 * 99 + 8, north=99, east=-99)
    too_far = make_incident(101, 0, north=-2)
    too_few_cases = [make_incident(case_id, 0, east=50) for case_id in (200, 200, 201)]

    incidents_df = create_incidents_df(
        spark, [*chain, too_late, too_far, *too_few_cases]
    )
    actual_df = spatial.incident_series(incidents_df)

    assert_rows_equal(
        actual_df, [(1, 0, 100, 100, date(2022, 1, 1), date(2023, 11, 25))]
    )


@pytest.mark.parametrize(
    ("day", "north", "east", "repeats"),
    [
        (0, 0, 0, 0),
        (0, 1, 1, 0),
        (1, 0, 0, 2),
        (7, 1, -1, 2),
        (8, 0, 0, 0),
        (1, 2, 0, 0),
    ],
)
def test_near_repeats_respect_time_and_distance_bounds(
    spark, day, north, east, repeats
):
    rows = [make_incident(1, 0)] * 3 + [make_incident(2, day, north, east)] * 2
    assert_rows_equal(
        spatial.near_repeats(create_incidents_df(spark, rows)),
        [(1, 5, repeats, repeats / 5)],
    )


@pytest.mark.parametrize("days", [0, 1, 7, 30, 2**31 - 1])
def test_near_repeats_match_brute_force_across_block_boundaries(spark, days):
    # Four spatial blocks meet at (0, 0), and the dates span several time blocks.
    rng = random.Random(3)
    cells = [(y, x) for y in range(-2, 2) for x in range(-2, 2)]
    events = [(n % 2, rng.choice(cells), rng.randrange(1000)) for n in range(1200)]
    events += events[:100]
    rows = [
        {
            **make_incident(None, day, north=y + 1),
            "crime_code": crime,
            "longitude": (x + 0.5) / 1000,
        }
        for crime, (y, x), day in events
    ]
    repeats = Counter(
        crime
        for crime, cell, day in events
        if any(
            c == crime and 1 <= day - d <= days and are_adjacent(cell, other_cell)
            for c, other_cell, d in events
        )
    )

    actual_df = spatial.near_repeats(create_incidents_df(spark, rows), days=days)

    assert_rows_equal(
        actual_df,
        [(crime, 650, repeats[crime], repeats[crime] / 650) for crime in (0, 1)],
    )


def test_near_repeats_count_duplicates_and_exclude_invalid_rows(spark):
    invalid_fields = [
        *({"crime_code": None}, {"date_occured": None}, {"date_occured": ""}),
        *(
            {"latitude": None},
            {"longitude": float("nan")},
            {"latitude": 0.0, "longitude": 0.0},
        ),
    ]
    invalid_rows = [
        {},
        *({**make_incident(1, 0), **fields} for fields in invalid_fields),
    ]
    rows = [
        *invalid_rows,
        make_incident(1, 1),
        make_incident(1, 1),
        make_incident(1, 2),
        *[make_incident(None, 2)] * 2,
    ]

    assert_rows_equal(
        spatial.near_repeats(create_incidents_df(spark, rows)), [(1, 5, 3, 0.6)]
    )
    assert_rows_equal(
        spatial.near_repeats(create_incidents_df(spark, invalid_rows)), []
    )


def test_near_repeats_do_not_shuffle_square_columns(spark):
    plan = get_query_plan(
        spatial.near_repeats(
            create_incidents_df(spark, [make_incident(1, 0), make_incident(2, 1)])
        )
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", plan)
    assert len(shuffle_inputs) == 3 and not any(
        "square" in columns for columns in shuffle_inputs
    )


def test_repair_coordinates_validates_against_inferred_region(spark):
    expected_by_point = {
        (38.95, -141.45): (38.95, -141.45, None),
        (39.05, -141.35): (39.05, -141.35, None),
        (-141.45, 38.95): (38.95, -141.45, "swapped"),
        (41.15, -141.45): (41.15, -141.45, "far_off"),
        (1e300, float("inf")): (None, None, "impossible"),
        (0.0, 0.0): (None, None, "placeholder"),
        (38.95, None): (None, None, "missing"),
    }
    points = [*expected_by_point, *[(38.95, -141.45)] * 20]
    incidents_df = create_incidents_df(
        spark, [{"latitude": y, "longitude": x} for y, x in points]
    )

    repaired_df = spatial.repair_coordinates(incidents_df)

    actual_df = repaired_df.select("latitude", "longitude", "coordinate_fault")
    assert_rows_equal(actual_df, map(expected_by_point.get, points), ordered=True)


def test_repair_coordinates_keeps_dispersed_points_and_fixes_in_range_swaps(spark):
    points = [(35.5 + y / 40, 21.7 + x / 25) for y in range(200) for x in range(100)]
    rows = [
        {"latitude": y, "longitude": x} for y, x in [*points, *[(23.73, 37.98)] * 200]
    ]

    repaired_df = spatial.repair_coordinates(create_incidents_df(spark, rows))

    expected = [
        *((*point, None) for point in points),
        *[(37.98, 23.73, "swapped")] * 200,
    ]
    assert_rows_equal(
        repaired_df.select("latitude", "longitude", "coordinate_fault"), expected
    )


def test_explicit_bounding_box_overrides_inferred_region(spark):
    incidents_df = create_incidents_df(spark, [{"latitude": 23.7, "longitude": 38.0}])
    repaired_df = spatial.repair_coordinates(
        incidents_df, spatial.BoundingBox((37, 39), (23, 24))
    )
    assert_rows_equal(
        repaired_df.select("latitude", "coordinate_fault"), [(38.0, "swapped")]
    )


def test_grid_does_not_wrap_at_antimeridian(spark):
    rows = [
        {**make_incident(day, day, north=day), "longitude": 180.0 * (-1) ** day}
        for day in range(4)
    ]
    assert spatial.near_repeats(create_incidents_df(spark, rows)).first().n_repeats == 0
