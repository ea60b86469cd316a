"""Detect and remove documents that contain an exact or approximate match of a benchmark item.

The benchmark is the query set. It is indexed in shards of bounded size, and each shard is matched
against every window of every document in one scan, without a shuffle. See :mod:`edit_search` for
the algorithm: CGK embedding, bit-sampling LSH, and exact edit distance.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, lit, octet_length, pmod, xxhash64

from casemart.llm.corpus import (
    SMALL_BATCH_CONF,
    Batches,
    split_batches,
    select_id_and_text,
    release_freed_memory,
)
from casemart.llm.edit_search import EditMatchConfig, ItemIndex
from casemart.operators.counting import total
from casemart.operators.joins import MeasuredTable
from casemart.operators.reshaping import union_all
from casemart.workspace import stage

_BLOCK_BYTES = 4 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: EditMatchConfig = EditMatchConfig(),
    index_bytes: int = 1 << 20,
) -> DataFrame:
    """Return document-item matches: ``doc_id``, ``item_id``, ``item_words``, minimum ``edits``.

    ``benchmark`` has ``item_id`` and ``text``; each scan indexes about ``index_bytes`` of its text.
    Texts and items of any length are searched in full, even an item of one common word. Those that
    are null or have no letters or digits never match. Rows with a null ``doc_id`` are ignored, and
    a null ``item_id`` is reported as null. Items are deduplicated, but duplicate documents are each
    reported. If either table is empty, the result is empty.
    """
    items = benchmark.selectExpr("CAST(item_id AS long)", "CAST(text AS string)")
    items = items.filter("text IS NOT NULL").distinct()
    total_bytes = items.agg(total(octet_length("text") + 8)).first()[0]
    num_shards = max(math.ceil(total_bytes / index_bytes), 1)
    shard = pmod(xxhash64("item_id", "text"), lit(num_shards))
    shard_matches = (
        _search_items(
            select_id_and_text(docs), items.filter(shard == shard_id).toArrow(), config
        )
        for shard_id in range(num_shards)
    )
    return union_all(stage(df, settings=SMALL_BATCH_CONF) for df in shard_matches)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: EditMatchConfig = EditMatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, sorted ``item_ids`` and ``least_edits`` for each row."""
    matches = find_contamination(docs, benchmark, config).groupBy("doc_id")
    matches = matches.agg(
        collect_set("item_id").alias("items"), F.min("edits").alias("least_edits")
    )
    return (
        MeasuredTable(matches)
        .lookup(docs.select("doc_id"), ["doc_id"])
        .selectExpr(
            "doc_id",
            "least_edits IS NOT NULL AS contaminated",
            "sort_array(coalesce(items, array())) AS item_ids",
            "least_edits",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: EditMatchConfig = EditMatchConfig()
) -> DataFrame:
    """Drop the documents matched by :func:`find_contamination`, leaving other rows unchanged."""
    matched_ids = MeasuredTable(
        find_contamination(docs, benchmark, config).select("doc_id").distinct()
    )
    return matched_ids.lookup(docs, ["doc_id"], "anti")


def _search_items(
    docs: DataFrame, items: pa.Table, config: EditMatchConfig
) -> DataFrame:
    index = ItemIndex(items["text"].combine_chunks(), config)
    item_ids = items["item_id"].combine_chunks()

    def search_partition(batches: Batches) -> Batches:
        release_freed_memory()
        for batch in split_batches(batches, _BLOCK_BYTES):
            if matches := list(index.search(batch["text"])):
                text_idx, item_idx, edits = np.array(matches).T
                yield pa.record_batch(
                    [
                        batch["doc_id"].take(text_idx),
                        item_ids.take(item_idx),
                        index.lengths[item_idx],
                        edits,
                    ],
                    ["doc_id", "item_id", "item_words", "edits"],
                )

    return docs.mapInArrow(
        search_partition, "doc_id long, item_id long, item_words long, edits long"
    )
