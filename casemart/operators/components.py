"""Connected components by iterative, partition-local graph contraction."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    least,
    size,
)

from casemart.operators.joins import lookup
from casemart.session import compute_task_count
from casemart.workspace import stage

Batches = Iterator[pa.RecordBatch]

_BATCH_ROWS = 2**16


def connected_components(edges_df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Label each ``node`` connected to another with ``root``, the minimum node ID in its component.

    ``edges_df`` has the long columns ``a`` and ``b``. Each group of the non-null ``within`` columns
    is a separate graph. The result is staged.

    Edges are range-partitioned into partitions of bounded size, regardless of component size or
    node degree, and each partition is solved in memory. Nodes that appear in several partitions
    link their local roots, giving a smaller graph for the next iteration. If neighbours have
    nearby IDs, the first iteration eliminates most edges, regardless of path length.
    """
    edges_df = edges_df.filter("a <> b").select(
        *within, greatest("a", "b").alias("a"), least("a", "b").alias("b")
    )
    edges_df, iteration_labels = stage(edges_df), []
    while num_edges := edges_df.count():
        partitioned_df = edges_df.repartitionByRange(
            compute_task_count(edges_df.sparkSession, num_edges), *within, "a", "b"
        )
        schema = partitioned_df.toDF(*within, "node", "root").schema
        local_labels_df = partitioned_df.mapInArrow(
            _make_local_solver(list(within)), schema
        )
        nodes_df = stage(
            local_labels_df.groupBy(*within, "node").agg(
                collect_set("root").alias("roots")
            )
        )
        nodes_df = nodes_df.withColumn("root", array_min("roots"))
        iteration_labels.append(nodes_df.drop("roots"))
        edges_df = (
            nodes_df.filter(size("roots") > 1)
            .select(*within, explode("roots").alias("a"), col("root").alias("b"))
            .filter("a <> b")
            .distinct()
        )
    labels_df = (
        iteration_labels.pop()
        if iteration_labels
        else edges_df.toDF(*within, "node", "root")
    )
    for previous_labels_df in reversed(iteration_labels):
        labels_df = stage(
            replace_with_roots(previous_labels_df, labels_df, "root", within)
        )
    return labels_df


def replace_with_roots(
    df: DataFrame, labels_df: DataFrame, column: str, within: Sequence[str] = ()
) -> DataFrame:
    """Replace each node ID in ``column`` with its root. An unlabelled node is its own root."""
    roots_df = labels_df.select(
        *within, col("node").alias(column), col("root").alias("_root")
    )
    joined_df = lookup(df, roots_df, [*within, column])
    return joined_df.withColumn(column, coalesce("_root", column)).drop("_root")


def _make_local_solver(within: list[str]) -> Callable[[Batches], Batches]:
    """Build the ``mapInArrow`` function that labels the components in one partition of edges.

    It is a closure so that executors don't need this package installed.
    """

    def reindex_nodes(edge_batches: list[np.ndarray]) -> np.ndarray:
        """Replace node IDs with dense indices in place, and return the sorted distinct IDs."""
        node_ids = np.concatenate(edge_batches, axis=None)
        node_ids.sort()
        node_ids = node_ids[np.append(True, node_ids[1:] != node_ids[:-1])]
        for endpoints in edge_batches:
            endpoints[:] = np.searchsorted(node_ids, endpoints)
        return node_ids

    def find_roots(edge_batches: list[np.ndarray], num_nodes: int) -> np.ndarray:
        """Return the component root of each node. Consumes ``edge_batches`` in place."""
        parent = np.arange(num_nodes)
        while any(endpoints.size for endpoints in edge_batches):
            for endpoints in edge_batches:
                np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
            for i, endpoints in enumerate(edge_batches):
                roots = parent[endpoints]
                edge_batches[i] = roots[:, roots[0] != roots[1]]
        return parent

    def label_partition(batches: Batches) -> Batches:
        # Keep the edges batched and update them in place to avoid holding a second copy in memory.
        edge_batches, group_batches = [], []
        for batch in filter(len, batches):
            edge_batches.append(
                np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()], dtype=np.int64)
            )
            group_batches.append([batch[name].dictionary_encode() for name in within])
            node_type = batch["a"].type
        if not edge_batches:
            return
        columns = {"node": pa.array(reindex_nodes(edge_batches), node_type)}
        for name, chunks in zip(within, zip(*group_batches)):
            group_keys = pa.chunked_array(chunks).unify_dictionaries()
            num_nodes = len(columns["node"])
            for endpoints, chunk in zip(edge_batches, group_keys.chunks):
                endpoints += chunk.indices.to_numpy().astype(np.int64) * num_nodes
            group_codes, node_indices = np.divmod(
                reindex_nodes(edge_batches), num_nodes
            )
            columns = {
                column: values.take(node_indices) for column, values in columns.items()
            }
            columns[name] = group_keys.chunk(0).dictionary.take(group_codes)
        nodes = pa.record_batch(columns).select([*within, "node"])
        roots = find_roots(edge_batches, len(nodes))
        for start in range(0, len(nodes), _BATCH_ROWS):
            batch_slice = slice(start, start + _BATCH_ROWS)
            yield nodes[batch_slice].append_column(
                "root", nodes["node"].take(roots[batch_slice])
            )

    return label_partition
