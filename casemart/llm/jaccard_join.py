"""Exact Jaccard self-join on word shingles, using R-trees over count vectors.

A corpus does not fit in one tree, so documents are partitioned into cells. Similar sets share
entire token groups, which guarantees that any two similar documents share a cell. Within each cell,
an R-tree over the count vectors generates candidate pairs, which are verified on the shingle sets.

Cells can be very large, so they are searched in tiles of bounded size. Two passes over random tiles
connect a large duplicate group in linear time. After that, only members outside a cell's largest
component are compared with the rest, with no loss of connectivity. Each tile emits spanning edges
rather than all matching pairs.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    least,
    struct,
)

from casemart.llm.arrays import to_list_array, owners, run_offsets
from casemart.llm.corpus import (
    Batches,
    split_batches,
    select_id_and_text,
    split_batches_by_group,
)
from casemart.llm.count_tree import CountTree, build_count_vectors, is_similar
from casemart.llm.shingles import (
    ShingleSimilarity,
    compute_group_signatures,
    build_shingle_sets,
)
from casemart.llm.union_find import UnionFind, find_multi_root_buckets
from casemart.operators.joins import MeasuredTable
from casemart.workspace import leaves_only_its_result, stage

_BLOCK_BYTES = 1 << 20
# Each document counts as at least this many shingles, which limits the number of points per tile.
_MIN_WEIGHT = 512
_TILE_COLUMNS = ["cell", "row", "column"]


@leaves_only_its_result
def near_duplicate_components(
    docs: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    tile_shingles: int = 1 << 18,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row.

    ``component_id`` is the lowest ``doc_id`` in the connected component. Words are split on ASCII
    whitespace with A-Z lowercased, and shingles are compared by 64-bit hash. The similarity
    threshold is inclusive, and texts are never truncated.

    Null texts and texts without words match nothing. Rows with a null ``doc_id`` are dropped. Rows
    that share a ``doc_id`` are each returned, in the same component. An empty corpus returns an
    empty result.
    """
    texts = select_id_and_text(docs)
    signatures_df = stage(_compute_signatures(texts, similarity))
    members = stage(_assign_cells(signatures_df))
    cell_sizes = members.groupBy("cell").agg(
        count("*").alias("n"), _count_tiles(tile_shingles, "tiles")
    )
    cells = MeasuredTable(
        cell_sizes.filter("n > 1").drop("n"), split=expr("count_if(tiles > 1)")
    )
    members = cells.lookup(members, ["cell"], "inner")

    union_find = UnionFind()
    tiled_df = members.withColumn("row", explode(expr("sequence(0, int(tiles > 1))")))
    tiled_df = tiled_df.withColumn(
        "column", expr("pmod(xxhash64(doc_id, cell, row), tiles)")
    )
    union_find.union(
        _find_edges(texts, tiled_df.withColumn("root", col("doc_id")), similarity)
    )
    if cells.metrics["split"]:
        members = union_find.find(members.filter("tiles > 1"), "doc_id")
        multi_root_cells = find_multi_root_buckets(members, "cell")
        if multi_root_cells.rows:
            tiled_df = _build_unmerged_tiles(
                multi_root_cells.lookup(members, ["cell"], "inner"), tile_shingles
            )
            union_find.union(_find_edges(texts, tiled_df, similarity))
    return union_find.find(
        signatures_df.select("doc_id", "n_shingles"), "doc_id", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: ShingleSimilarity = ShingleSimilarity()
) -> DataFrame:
    """Return the rows whose ``doc_id`` is null or the lowest in its component, unchanged."""
    components = near_duplicate_components(docs, similarity)
    duplicates = MeasuredTable(
        components.filter("doc_id <> component_id").select("doc_id")
    )
    return duplicates.lookup(docs, ["doc_id"], "anti")


def _compute_signatures(texts: DataFrame, similarity: ShingleSimilarity) -> DataFrame:
    def compute_batch_signatures(batches: Batches) -> Batches:
        for block in split_batches(batches, _BLOCK_BYTES):
            tokens, offsets = build_shingle_sets(block["text"], similarity.words)
            doc_indices, size_class, min_shared, *signatures = compute_group_signatures(
                tokens, offsets, similarity.ratio
            )
            classes = pa.StructArray.from_arrays(
                [size_class, min_shared, to_list_array(*signatures)],
                ["class", "shared", "signatures"],
            )
            classes = to_list_array(
                classes, np.searchsorted(doc_indices, np.arange(len(offsets)))
            )
            columns = [block["doc_id"], np.diff(offsets), classes]
            yield pa.record_batch(columns, ["doc_id", "n_shingles", "classes"])

    classes_type = "array<struct<class: long, shared: long, signatures: array<long>>>"
    return texts.mapInArrow(
        compute_batch_signatures,
        f"doc_id long, n_shingles long, classes {classes_type}",
    )


def _assign_cells(signatures_df: DataFrame) -> DataFrame:
    """Assign documents to cells. A signature's cell ID is the lowest ``doc_id`` that has it.

    Similar documents have at least ``shared`` signatures in common, so each document can skip its
    ``shared - 1`` most frequent ones (prefix filtering). This prevents a widely quoted passage from
    creating a cell.
    """
    entries = signatures_df.selectExpr("doc_id", "n_shingles", "inline(classes)")
    entries = entries.withColumn("signature", explode("signatures")).drop("signatures")
    signature_counts = entries.groupBy("signature").agg(
        F.min("doc_id").alias("cell"), count("*").alias("n")
    )
    rarest_sql = "slice(sort_array(held), 1, int(greatest(size(held) - shared + 1, 0)))"
    return (
        MeasuredTable(signature_counts.filter("n > 1"))
        .lookup(entries, ["signature"], "inner")
        .groupBy("doc_id", "n_shingles", "class", "shared")
        .agg(collect_set(struct("n", "signature", "cell")).alias("held"))
        .selectExpr(
            "doc_id",
            "n_shingles",
            f"explode(array_distinct({rarest_sql}.cell)) AS cell",
        )
        .distinct()
    )


def _count_tiles(tile_shingles: int, alias: str, condition: str = "true") -> Column:
    """Build an aggregate for the number of tiles needed by the members matching ``condition``."""
    weight_sql = f"if({condition}, greatest(n_shingles, {_MIN_WEIGHT}), 0)"
    return expr(
        f"least(ceil(sum({weight_sql}) / {tile_shingles}), count_if({condition})) AS {alias}"
    )


def _build_unmerged_tiles(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Build tiles that pair each member outside the ``main`` component with the rest of its cell."""
    tile_counts = members.groupBy("cell").agg(
        _count_tiles(tile_shingles, "strays", "root <> main"),
        _count_tiles(tile_shingles, "mains", "root = main"),
    )
    hash_sql = "xxhash64(doc_id)"
    block_sql = f"if(root = main, strays + pmod({hash_sql}, mains), pmod({hash_sql}, strays)) AS block"
    other_blocks_sql = (
        "explode(sequence(0L, if(root = main, strays, strays + mains) - 1)) AS other"
    )
    return (
        MeasuredTable(tile_counts)
        .lookup(members, ["cell"], "inner")
        .selectExpr("doc_id", "root", "cell", block_sql, other_blocks_sql)
        .withColumns(
            {"row": least("block", "other"), "column": greatest("block", "other")}
        )
    )


def _find_edges(
    texts: DataFrame, tiled_df: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Join texts to their tiles and return edges (``a``, ``b``) spanning each tile's components."""
    threshold = similarity.ratio

    def search_tiles(batches: Batches) -> Batches:
        for batch in split_batches_by_group(
            batches, _TILE_COLUMNS, "text", _BLOCK_BYTES
        ):
            tokens, offsets = build_shingle_sets(batch["text"], similarity.words)
            sizes = np.diff(offsets)
            roots = batch["root"].to_numpy()
            labels = roots.copy()
            bounds = run_offsets(
                *(batch[key].to_numpy() for key in _TILE_COLUMNS)
            ).tolist()
            for start, end in zip(bounds, bounds[1:]):
                tile_tokens = tokens[offsets[start] : offsets[end]]
                _merge_similar(
                    tile_tokens, sizes[start:end], labels[start:end], threshold
                )
            yield pa.record_batch({"a": roots, "b": labels}).filter(roots != labels)

    assignments = MeasuredTable(tiled_df.select("doc_id", "root", *_TILE_COLUMNS))
    # Deduplicate so that repeated rows of a document don't inflate its tiles.
    tiled_texts = (
        assignments.lookup(texts, ["doc_id"], "inner")
        .repartition(*_TILE_COLUMNS)
        .distinct()
    )
    return tiled_texts.sortWithinPartitions(*_TILE_COLUMNS).mapInArrow(
        search_tiles, "a long, b long"
    )


def _merge_similar(
    tokens: np.ndarray, sizes: np.ndarray, labels: np.ndarray, threshold: Fraction
) -> None:
    """Update ``labels`` in place so that similar sets in a tile share a label."""
    bitmaps = None
    for a, b in CountTree(build_count_vectors(tokens, sizes)).close_pairs(
        threshold, labels
    ):
        bitmaps = _build_bitmaps(tokens, sizes) if bitmaps is None else bitmaps
        chunk_size = (1 << 18) // bitmaps.shape[1] + 1
        for start in range(0, len(a), chunk_size):
            left = a[start : start + chunk_size]
            right = b[start : start + chunk_size]
            overlap = np.bitwise_count(bitmaps[left] & bitmaps[right]).sum(
                axis=1, dtype=np.int64
            )
            is_match = is_similar(overlap, sizes[left] + sizes[right], threshold) & (
                overlap > 0
            )
            for i, j in zip(left[is_match].tolist(), right[is_match].tolist()):
                low, high = sorted((labels[i], labels[j]))
                if low != high:
                    labels[labels == high] = low


def _build_bitmaps(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build one bitmap per set, over the tokens that appear in at least two sets."""
    order = np.argsort(tokens)
    token_counts = np.diff(run_offsets(tokens[order]))
    set_indices = owners(sizes)[order[np.repeat(token_counts > 1, token_counts)]]
    bit_indices = owners(token_counts[token_counts > 1])
    bitmaps = np.zeros(
        (len(sizes), np.count_nonzero(token_counts > 1) // 64 + 1), np.uint64
    )
    flat_indices = set_indices * bitmaps.shape[1] + (bit_indices >> 6)
    np.add.at(
        bitmaps.reshape(-1),
        flat_indices,
        np.uint64(1) << (bit_indices & 63).view(np.uint64),
    )
    return bitmaps
