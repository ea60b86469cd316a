import random
import tracemalloc
from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import desc, spark_partition_id

from casemart.operators.components import _make_local_solver, connected_components
from casemart.operators.counting import count_by, count_sets, ranked_top_k, top_k
from casemart.operators.dependencies import (
    _make_pair_counter,
    compute_joint_counts,
    compute_dependency_strengths,
)
from casemart.operators.joins import (
    _split_by_bloom_filter,
    can_broadcast,
    join_on,
    lookup,
    sparse_lookup,
)
from casemart.operators.ordering import take_ordered, with_row_number, runs
from casemart.operators.reshaping import create_literal_df
from casemart.operators.skew import (
    distinct_keys,
    find_heavy_hitters,
    find_skewed_buckets,
)
from casemart.session import BROADCAST_BYTES, MAX_TASK_ROWS, MIN_TASK_ROWS
from tests import brute_force
from tests.comparing import assert_rows_equal, get_query_plan, collect_rows


@pytest.fixture
def as_if_large(set_conf):
    """Force large-input code paths by disabling broadcasts and using many partitions."""
    set_conf(BROADCAST_BYTES.name, 0)
    set_conf(MIN_TASK_ROWS.name, 10)
    set_conf("spark.sql.shuffle.partitions", 12)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def skewed(spark):
    """Return 3000 rows, of which a third are duplicates of one row and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    return spark.range(3000, numPartitions=12).selectExpr(
        key_expr, "if(id % 3 = 0, 0, id) AS value"
    )


class TestLookup:
    @pytest.fixture
    def table(self, spark):
        rows = [
            (7, "hot"),
            (7, "hot too"),
            (None, "none"),
            (10, "plain"),
            (-1, "unused"),
        ]
        return create_literal_df(spark, rows, "key long, label string")

    def test_broadcasts_small_table(self, skewed, table):
        plan = get_query_plan(lookup(skewed, table, ["key"]))
        assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan

    def test_broadcast_size_estimate_includes_string_length(self, spark, set_conf):
        set_conf(BROADCAST_BYTES.name, 10_000)
        tables = [
            spark.range(10).selectExpr(f"repeat('x', {size}) AS text")
            for size in (10, 2000)
        ]
        assert can_broadcast([*tables, tables[1].limit(0)]) == [True, False, True]

    @pytest.mark.parametrize("null_safe", [False, True])
    @pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
    def test_salted_join_matches_plain_join(
        self, as_if_large, skewed, table, how, null_safe
    ):
        salted_df = lookup(skewed, table, ["key"], how, null_safe=null_safe)

        assert "_salt" in get_query_plan(
            salted_df
        ) and "Broadcast" not in get_query_plan(salted_df)
        assert_rows_equal(
            salted_df,
            collect_rows(join_on(skewed, table, ["key"], how, null_safe=null_safe)),
        )

    @pytest.mark.parametrize("null_safe", [False, True])
    @pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
    def test_sparse_lookup_matches_plain_join(
        self, as_if_large, skewed, table, how, null_safe
    ):
        result_df = sparse_lookup(skewed, table, ["key"], how, null_safe=null_safe)
        assert_rows_equal(
            result_df,
            collect_rows(join_on(skewed, table, ["key"], how, null_safe=null_safe)),
        )

    def test_bloom_filter_prunes_most_unmatched_rows(self, spark):
        candidates_df, unmatched_df = _split_by_bloom_filter(
            spark.range(50_000), spark.range(0, 50_000, 50), ["id"]
        )

        assert unmatched_df.filter("id % 50 = 0").isEmpty()
        assert candidates_df.count() < 1500

    def test_hot_keys_are_spread_across_partitions(self, as_if_large, skewed, table):
        joined_df = lookup(skewed, table, ["key"]).select("key", spark_partition_id())
        row_counts = Counter(
            row for row in collect_rows(joined_df) if row[0] in (7, None)
        )

        assert max(n for (key, _), n in row_counts.items() if key == 7) <= 2000 / 3
        assert max(n for (key, _), n in row_counts.items() if key is None) <= 1000 / 2


def test_skew_detection_flags_only_hot_keys(spark, as_if_large, skewed):
    assert (
        find_skewed_buckets(spark.range(3000).selectExpr("id % 100 AS key"), ["key"])
        == {}
    )
    assert len(find_skewed_buckets(skewed, ["key"])) == 2


def test_distinct_keys_are_exact_with_bounded_partition_size(
    as_if_large, set_conf, skewed
):
    set_conf(MAX_TASK_ROWS.name, 60)
    result_df = distinct_keys(skewed, ["key"])

    assert_rows_equal(result_df, [(None,), *((key,) for key in range(1, 3000, 3))])
    assert (
        max(Counter(collect_rows(result_df.select(spark_partition_id()))).values())
        <= 60
    )


def test_heavy_hitters_are_exact_at_the_threshold(spark):
    key_expr = "CASE WHEN id < 1000 THEN -1 WHEN id < 1999 THEN -2 ELSE id END AS key"
    result_df = find_heavy_hitters(
        spark.range(100_000).selectExpr(key_expr), ["key"], one_in=100
    )
    assert_rows_equal(result_df, [(-1, 1000, 100_000)])


def test_count_sets_matches_separate_aggregations(spark):
    df = spark.range(60).selectExpr(
        "nullif(id % 3, 0) AS a", "id % 4 AS b", "nullif(string(id % 5), '0') AS c"
    )
    grouping_sets = [("a",), ("b", "a"), ("c", "a"), ("c",)]

    for columns, counts_df in count_sets(df, grouping_sets).items():
        assert counts_df.dtypes == count_by(df, *columns).dtypes
        assert_rows_equal(counts_df, collect_rows(count_by(df, *columns)))


def test_top_k_breaks_ties_by_label_without_full_sort(spark):
    counts_df = create_literal_df(
        spark, [("b", 1), ("z", 2), (None, 1), ("a", 1)], "label string, n long"
    )

    assert "TakeOrderedAndProject" in get_query_plan(top_k(counts_df, 3))
    assert_rows_equal(
        ranked_top_k(counts_df, 3),
        [(1, "z", 2), (2, None, 1), (3, "a", 1)],
        ordered=True,
    )


@pytest.mark.parametrize("n", [0, 2, 4, 9])
def test_take_ordered_sorts_nulls_last(spark, n):
    sorted_rows = [(1, "a"), (1, "b"), (1, None), (None, "a"), (None, None)]
    df = create_literal_df(spark, sorted_rows[::-1], "key int, text string")
    assert_rows_equal(take_ordered(df, n), sorted_rows[:n], ordered=True)


def test_row_numbers_are_consecutive_across_partitions(spark, as_if_large):
    df = spark.range(1000).selectExpr("id * 37 % 1000 AS value")
    result_df = with_row_number(df, [desc("value")], "place")

    assert "SinglePartition" not in get_query_plan(result_df)
    assert_rows_equal(result_df, [(1000 - value, value) for value in range(1000)])


@pytest.mark.parametrize("change_rate", [0.0, 0.01, 0.6])
def test_runs_of_hot_keys_are_merged_across_partitions(spark, as_if_large, change_rate):
    rng, state, events = random.Random(1), None, []
    for event_id in range(900):
        state = rng.choice(["a", "b", None]) if rng.random() < change_rate else state
        events.append(
            (rng.choice([1, 2, rng.randrange(100)]), event_id // 200, event_id, state)
        )
    df = create_literal_df(
        spark, events + events[::7], "key int, time int, number int, state string"
    )

    expected = []
    for key, key_events in groupby(sorted(events), lambda event: event[0]):
        key_runs = [list(run) for _, run in groupby(key_events, lambda event: event[3])]
        for run_number, (run, next_run) in enumerate(pairwise([*key_runs, None]), 1):
            end_time = next_run[0][1] if next_run else None
            expected.append((key, run_number, run[0][3], run[0][1], end_time, len(run)))

    assert len(find_skewed_buckets(df, ["key"])) == 2
    assert_rows_equal(runs(df, "key", ["time", "number"], ["state"]), expected)


GRAPHS = {
    "chain": list(pairwise(range(2000))),
    "scattered chain": list(
        pairwise(random.Random(1).sample(range(-1000, 1000), 2000))
    ),
    "star around the greatest": [(2**62, node) for node in range(2000)],
    "sparse": [
        tuple(random.Random(seed).choices(range(3000), k=2)) for seed in range(1500)
    ],
    "loops and copies": [(1, 1), (2, 3), (3, 2), (2, 3)],
    "empty": [],
}


@pytest.mark.parametrize("name", GRAPHS)
def test_connected_components_match_brute_force(spark, set_conf, name):
    set_conf(MAX_TASK_ROWS.name, 300)
    graphs = {1: GRAPHS[name], 2: GRAPHS[name][::2]}
    edges = [(scope, *edge) for scope, graph in graphs.items() for edge in graph]

    labels_df = connected_components(
        create_literal_df(spark, edges, "scope int, a long, b long"), ["scope"]
    )

    expected = [
        (scope, node, min(component))
        for scope, graph in graphs.items()
        for component in brute_force.find_connected_components(
            (a for a, b in graph if a != b), graph
        )
        for node in component
    ]
    assert_rows_equal(labels_df, expected)


def test_connected_components_separate_graphs_by_composite_key(spark):
    edges = [("x", 1, 5, 4), ("x", 2, 4, 3), ("y", 1, 4, 2), ("y", 1, 2, -(2**63))]
    edges_df = create_literal_df(
        spark, edges, "name string, number int, a long, b long"
    )

    expected = [("x", 1, 4, 4), ("x", 1, 5, 4), ("x", 2, 3, 3), ("x", 2, 4, 3)]
    expected += [("y", 1, node, -(2**63)) for node in (4, 2, -(2**63))]
    assert_rows_equal(connected_components(edges_df, ["name", "number"]), expected)


def test_local_solver_uses_bounded_memory():
    nodes = np.arange(500_000)
    edges = pa.table({"scope": np.zeros_like(nodes), "a": nodes + 1, "b": nodes})

    tracemalloc.start()
    try:
        labels = pa.Table.from_batches(
            _make_local_solver(["scope"])(edges.to_batches(10_000))
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()

    assert (len(labels), labels["root"].unique().to_pylist()) == (len(edges) + 1, [0])
    assert peak_bytes < 3 * edges.nbytes


def test_joint_counts_aggregate_across_batches_with_different_dictionaries(
    spark, set_conf
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    set_conf(MAX_TASK_ROWS.name, 20)
    rng = random.Random(2)
    values = [*"abcdé", "", None]
    rows = [(None, None)] * 30 + [tuple(rng.choices(values, k=2)) for _ in range(300)]

    result_df = compute_joint_counts(
        create_literal_df(spark, rows, "x string, y string"), [("x", "y"), ("y", "x")]
    )

    pair_counts = Counter([(0, x, y) for x, y in rows] + [(1, y, x) for x, y in rows])
    assert_rows_equal(
        result_df,
        [(*pair, n) for pair, n in pair_counts.items() if pair[1] is not None],
    )


def test_pair_counter_uses_bounded_memory_for_long_strings():
    long_strings = pa.array([f"{number:01000d}" for number in range(1000)])
    baseline_bytes = pa.total_allocated_bytes()
    memory_samples = []

    def generate_batches():
        for _ in range(150):
            memory_samples.append(pa.total_allocated_bytes() - baseline_bytes)
            yield pa.record_batch({"x": long_strings, "y": long_strings})

    result_batches = _make_pair_counter([("x", "y")], MAX_TASK_ROWS.default)(
        generate_batches()
    )

    assert sum(batch["n"].sum().as_py() for batch in result_batches) == 150_000
    assert max(memory_samples) < 64 * 1024 * 1024


def test_nearly_constant_column_is_not_reported_as_functionally_dependent(spark):
    df = spark.range(1000).selectExpr(
        "id % 10 AS code", "id % 5 AS label", "id = 0 AS rare"
    )
    result_df = compute_dependency_strengths(
        compute_joint_counts(df, [("code", "label"), ("code", "rare")])
    )
    assert_rows_equal(result_df, [(0, 1.0), (1, 0.0)])
