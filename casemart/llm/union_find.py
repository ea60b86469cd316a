"""Distributed union-find (connected components) on an edge list, using only DataFrame operations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, struct

from casemart.operators.joins import MeasuredTable
from casemart.session import compute_task_count

_HOPS_PER_PASS = 4


class UnionFind:
    """Disjoint sets of long ids, each rooted at its smallest member. Unseen ids are singletons.

    Each round attaches every root to its smallest adjacent root, then compresses paths by pointer
    jumping. Rounds repeat on the edges that still connect different sets, so the number of rounds
    is logarithmic. No step collects a whole set or all of a node's edges in one task.
    """

    def __init__(self) -> None:
        self._rounds: list[MeasuredTable] = []

    def union(self, edges: DataFrame) -> None:
        """Merge the sets containing ``a`` and ``b`` for each edge."""
        cross_edges = MeasuredTable(self._between_sets(edges, self._rounds))
        while cross_edges.rows:
            num_tasks = compute_task_count(edges.sparkSession, cross_edges.rows)
            parents = cross_edges.frame.groupBy(col("a").alias("node")).agg(
                F.min("b").alias("parent")
            )
            self._rounds.append(
                _compress_paths(MeasuredTable(parents.coalesce(num_tasks)))
            )
            cross_edges = MeasuredTable(
                self._between_sets(cross_edges.frame, self._rounds[-1:]).coalesce(
                    num_tasks
                )
            )
        if len(self._rounds) > 1:
            forest = self._rounds[0].frame
            for round_parents in self._rounds[1:]:
                forest = _replace_with_parent(
                    forest, "parent", round_parents
                ).unionByName(round_parents.frame)
            self._rounds = [MeasuredTable(forest)]

    def find(self, df: DataFrame, node_col: str, root_col: str = "root") -> DataFrame:
        """Add ``root_col`` with the root of the set containing each row's ``node_col``."""
        df = df.withColumn(root_col, col(node_col))
        for parents in self._rounds:
            df = _replace_with_parent(df, root_col, parents)
        return df

    @staticmethod
    def _between_sets(edges: DataFrame, rounds: list[MeasuredTable]) -> DataFrame:
        for parents in rounds:
            edges = _replace_with_parent(
                _replace_with_parent(edges, "a", parents), "b", parents
            )
        return edges.filter("a <> b").selectExpr(
            "greatest(a, b) AS a", "least(a, b) AS b"
        )


def find_multi_root_buckets(members: DataFrame, bucket_col: str) -> MeasuredTable:
    """Return buckets with multiple distinct ``root`` values, with the most frequent as ``main``.

    Only members outside the ``main`` set can add a new edge, so only they need to be compared.
    """
    root_counts = members.groupBy(bucket_col, "root").agg(count("*").alias("n"))
    most_frequent_root = F.max(struct("n", "root"))["root"].alias("main")
    buckets = root_counts.groupBy(bucket_col).agg(
        most_frequent_root, count("*").alias("sets")
    )
    return MeasuredTable(buckets.filter("sets > 1").drop("sets"))


def _replace_with_parent(
    df: DataFrame, column: str, parents: MeasuredTable
) -> DataFrame:
    joined = parents.lookup(df, [column], node=column, parent="_next")
    return joined.withColumn(column, coalesce("_next", column)).drop("_next")


def _compress_paths(parents: MeasuredTable) -> MeasuredTable:
    """Apply pointer jumping until every node points directly to its root."""
    while True:
        ancestors = parents.frame
        for _ in range(_HOPS_PER_PASS):
            ancestors = _replace_with_parent(
                ancestors.withColumn("before", col("parent")), "parent", parents
            )
        parents = MeasuredTable(ancestors, moving=expr("count_if(before <> parent)"))
        parents.frame = parents.frame.drop("before")
        if not parents.metrics["moving"]:
            return parents
