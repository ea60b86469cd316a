"""Brute-force reference implementations of the library's distributed algorithms."""

import math
from collections import defaultdict
from collections.abc import Hashable, Iterable

from casemart.queries.shared_sql import INCIDENTS_WITH_DATES, HAS_VALID_COORDINATES
from tests.comparing import connect_duckdb


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> list[set]:
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    unvisited, components = set(nodes), []
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = set().union(*(neighbours[node] for node in frontier)) - component
        unvisited -= component
        components.append(component)
    return components


def read_geolocated_rows(data_dir: str) -> list[dict]:
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(
            f"FROM {INCIDENTS_WITH_DATES} WHERE {HAS_VALID_COORDINATES}"
        )
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def get_grid_cell(row: dict, cells_per_degree: int) -> tuple[int, int]:
    return tuple(
        math.floor(row[axis] * cells_per_degree) for axis in ("latitude", "longitude")
    )


def are_adjacent(a: tuple[int, int], b: tuple[int, int]) -> bool:
    return abs(a[0] - b[0]) <= 1 and abs(a[1] - b[1]) <= 1
