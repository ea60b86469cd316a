"""Remove substrings that already occur in an earlier document, using suffix arrays.

A window is a substring of ``min_bytes`` bytes. A suffix array of the whole corpus is too large for
one task, so the work is partitioned such that identical windows are co-located:

1. Key each window by its minimizer, the minimum hash of its shorter substrings. Identical windows
   have the same key, and about a dozen adjacent windows share one, so the keys are much smaller
   than the text.
2. Shuffle only the keys. Each key found in multiple documents is assigned an owner: the text chunk
   with the smallest ``doc_id`` that contains it. Windows with other keys can't be duplicates.
3. Extract consecutive windows with the same owner as fragments and partition them by owner. Each
   task sorts its suffixes (:mod:`suffix_sort`) and marks the windows found in an earlier document.
4. Split skewed owners into slices, replicating the owner's own text to each. Windows that a slice
   can't resolve are rekeyed by a hash of all their bytes and reprocessed until none remain.
"""

import math
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    length,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from casemart.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    get_bytes_and_offsets,
    to_list_array,
    mix64,
    lengths_to_offsets,
    owners,
    run_offsets,
    segment_sums,
    slices,
    concat_ranges,
)
from casemart.llm.corpus import (
    Batches,
    split_batches,
    select_id_and_text,
    split_batches_by_group,
)
from casemart.llm.suffix_sort import PrefixHashes, hash_base, sort_suffixes
from casemart.operators.counting import total
from casemart.operators.joins import MeasuredTable, lookup
from casemart.operators.reshaping import union_all
from casemart.workspace import leaves_only_its_result, stage

_PIECE_WINDOWS = 1 << 15
_BLOCK_BYTES = 1 << 20
_CACHED_BYTES = 1 << 16
_KEYS_PER_TASK = 1 << 20
# Chunk id = block id + (chunk index << _PIECE_SHIFT). Block ids leave these bits unused.
_PIECE_SHIFT = 18


def remove_duplicate_spans(
    docs: DataFrame, min_bytes: int = 50, slice_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes`` substring that occurs in an earlier document.

    For each row, returns ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed ranges, as
    ``start`` and ``length`` in UTF-8 bytes) and ``kept`` (the remaining bytes; a span boundary can
    split a character). Earlier means a smaller ``doc_id``. Matching uses the original input, and
    repeats within a single document are retained. ``min_bytes`` must be between 8 and 256.

    Null text is treated as empty, and long texts are never truncated. Rows with a null ``doc_id``
    are dropped. Rows with the same ``doc_id`` are treated as copies: they aren't matched against
    each other, and spans found in any of them are removed from all. An empty corpus returns an
    empty result.
    """
    if not 8 <= min_bytes <= 256:
        raise ValueError("min_bytes must be from 8 to 256")
    texts = select_id_and_text(docs)
    texts_with_spans = lookup(
        texts, _find_duplicate_spans(texts, min_bytes, slice_bytes), ["doc_id"]
    )
    return texts_with_spans.mapInArrow(
        _remove_spans,
        "doc_id long, n_bytes long, spans array<struct<start: long, length: long>>, kept binary",
    )


@leaves_only_its_result
def _find_duplicate_spans(texts: DataFrame, window: int, slice_bytes: int) -> DataFrame:
    """Return the duplicate ``spans`` of each ``doc_id`` that has any. Spans may overlap."""
    unresolved = texts.selectExpr(
        "doc_id", "0L AS start", "CAST(text AS binary) AS data"
    )
    span_dfs = []
    for attempt in count():
        hasher = _MinimizerHasher(
            window, window if attempt else window * 9 // 16, attempt
        )
        fragments = stage(_find_shared_fragments(unresolved, hasher), "zstd")
        window_runs = stage(_sort_fragments(fragments, window, slice_bytes), "zstd")
        span_dfs.append(window_runs.filter("data IS NULL"))
        unresolved = window_runs.filter("data IS NOT NULL").drop("length")
        if unresolved.isEmpty():
            by_doc = union_all(span_dfs).groupBy("doc_id")
            return by_doc.agg(collect_set(struct("start", "length")).alias("spans"))


class _MinimizerHasher:
    """Keys each window by its minimizer: the minimum hash of its ``anchor``-byte substrings."""

    def __init__(self, window: int, anchor: int, attempt: int) -> None:
        self.window = window
        self._anchor = anchor
        self._base = hash_base(attempt)
        self.keys_per_byte = 2 / (window - anchor + 2)

    def runs(self, block: dict, num_tasks: int) -> tuple[np.ndarray, ...]:
        """Return the chunk index, byte offset, window count and key of each run of equal keys.

        The upper 32 bits of a key hold its task id. Key collisions only cause extra sorting.
        """
        offsets = lengths_to_offsets(block["lengths"])
        results = []
        for first, end in slices(block["lengths"], _CACHED_BYTES):
            local_offsets = offsets[first : end + 1] - offsets[first]
            keys = self._keys(block["data"][offsets[first] : offsets[end]])
            stops = local_offsets[1:] - self.window + 1
            is_boundary = np.ones(len(keys) + 1, bool)
            np.not_equal(keys[1:], keys[:-1], out=is_boundary[1:-1])
            is_boundary[local_offsets[:-1]] = is_boundary[stops] = True
            boundaries = np.flatnonzero(is_boundary)
            first_runs = np.searchsorted(boundaries, local_offsets[:-1])
            run_counts = np.searchsorted(boundaries, stops) - first_runs
            run_idx = concat_ranges(first_runs, run_counts)
            starts = boundaries[run_idx]
            chunk_idx = first + owners(run_counts)
            results.append(
                (
                    chunk_idx,
                    offsets[first] + starts,
                    boundaries[run_idx + 1] - starts,
                    mix64(keys[starts]),
                )
            )
        chunk_idx, starts, window_counts, keys = map(np.concatenate, zip(*results))
        return (
            chunk_idx,
            starts,
            window_counts,
            ((keys >> 32) * num_tasks >> 32 << 32) | keys & 0xFFFFFFFF,
        )

    def _keys(self, data: np.ndarray) -> np.ndarray:
        keys = PrefixHashes(data, self._base).of_all(self._anchor) * GOLDEN_RATIO_64
        covered = 1
        anchors_per_window = self.window - self._anchor + 1
        while covered < anchors_per_window:
            step = min(covered, anchors_per_window - covered)
            keys = np.minimum(keys[:-step], keys[step:])
            covered = covered + step
        return keys


def _find_shared_fragments(texts: DataFrame, hasher: _MinimizerHasher) -> DataFrame:
    """Return runs of windows whose keys occur in multiple documents, each with its ``owner``.

    ``lead`` marks the fragments that come from the owner chunk itself.
    """
    blocks = texts.mapInArrow(
        lambda batches: _pack_blocks(batches, hasher.window),
        "doc_ids binary, starts binary, lengths binary, size long, data binary",
    )
    blocks = stage(blocks.withColumn("block", monotonically_increasing_id()))
    total_bytes = blocks.agg(total("size")).first()[0]
    num_tasks = max(math.ceil(total_bytes * hasher.keys_per_byte / _KEYS_PER_TASK), 1)
    block_keys = blocks.mapInArrow(
        lambda batches: _emit_block_keys(batches, hasher, num_tasks),
        "task int, block long, keys binary, docs binary, pieces binary, contested binary",
    )
    key_owners = block_keys.repartitionById(num_tasks, col("task")).mapInArrow(
        _assign_key_owners, "block long, task int, keys binary, owners binary"
    )
    return (
        blocks.groupBy("block")
        .cogroup(key_owners.groupBy("block"))
        .applyInArrow(
            lambda block, block_owners: _extract_fragments(
                block, block_owners, hasher, num_tasks
            ),
            "owner long, lead boolean, doc_id long, start long, data binary",
        )
    )


def _pack_blocks(batches: Batches, window: int) -> Batches:
    """Split texts into chunks that overlap by ``window - 1`` bytes and pack them into blocks."""
    for batch in split_batches(batches, _BLOCK_BYTES * 7 // 8, "data"):
        batch = batch.sort_by("doc_id")
        data, offsets = get_bytes_and_offsets(batch["data"])
        sizes = np.diff(offsets)
        chunk_counts = -(-np.maximum(sizes - window + 1, 0) // _PIECE_WINDOWS)
        row_idx = owners(chunk_counts)
        chunk_offsets = concat_ranges(0, chunk_counts) * _PIECE_WINDOWS
        lengths = np.minimum(
            sizes[row_idx] - chunk_offsets, _PIECE_WINDOWS + window - 1
        )
        doc_ids, starts = (
            batch["doc_id"].to_numpy()[row_idx],
            batch["start"].to_numpy()[row_idx] + chunk_offsets,
        )
        source_offsets = offsets[row_idx] + chunk_offsets
        for first, end in slices(np.maximum(lengths, 64), _BLOCK_BYTES):
            block_slice = slice(first, end)
            text = b"".join(
                data[pos : pos + n]
                for pos, n in zip(source_offsets[block_slice], lengths[block_slice])
            )
            columns = [
                [values[block_slice].tobytes()] for values in (doc_ids, starts, lengths)
            ]
            yield pa.record_batch(
                [*columns, [len(text)], [pa.compress(text, "zstd", asbytes=True)]],
                ["doc_ids", "starts", "lengths", "size", "data"],
            )


def _unpack_block(blocks: pa.RecordBatch | pa.Table, index: int) -> dict:
    [block] = blocks.slice(index, 1).to_pylist()
    block["data"] = np.frombuffer(
        pa.decompress(block["data"], block["size"], "zstd"), np.uint8
    )
    columns = ("doc_ids", "starts", "lengths")
    return block | {name: np.frombuffer(block[name], np.int64) for name in columns}


def _emit_block_keys(
    batches: Batches, hasher: _MinimizerHasher, num_tasks: int
) -> Batches:
    """Yield one row per block and task, with the distinct keys and each key's first chunk."""
    for block in (
        _unpack_block(batch, i) for batch in batches for i in range(len(batch))
    ):
        chunk_idx, _, _, keys = hasher.runs(block, num_tasks)
        order = np.argsort(keys)
        group_starts = run_offsets(keys[order])[:-1]
        first_chunk, last_chunk = (
            ufunc.reduceat(chunk_idx[order], group_starts)
            for ufunc in (np.minimum, np.maximum)
        )
        keys = keys[order[group_starts]]
        # Sort by chunk within each task so that doc ids and chunk indices compress well.
        order = np.argsort((keys >> 32 << 32).view(np.int64) | first_chunk)
        keys = keys[order]
        first_chunk = first_chunk[order]
        last_chunk = last_chunk[order]
        task_offsets = run_offsets(keys >> 32)
        doc_ids = block["doc_ids"]
        yield pa.record_batch(
            {
                "task": (keys[task_offsets[:-1]] >> 32).astype(np.int32),
                "block": np.full(len(task_offsets) - 1, block["block"]),
                "keys": to_binary_array(keys.astype(np.uint32), task_offsets),
                "docs": to_binary_array(doc_ids[first_chunk], task_offsets),
                "pieces": to_binary_array(first_chunk.astype(np.uint16), task_offsets),
                "contested": to_binary_array(
                    doc_ids[first_chunk] != doc_ids[last_chunk], task_offsets
                ),
            }
        )


def _assign_key_owners(batches: Batches) -> Batches:
    """Yield the owners of each block's shared keys.

    Loads the whole partition into memory, as the number of keys per task is bounded.
    """
    if not (all_batches := list(batches)):
        return
    block_keys = pa.concat_batches(all_batches)
    keys, offsets = get_bytes_and_offsets(block_keys["keys"])
    keys = keys.view(np.uint32)
    row_idx = owners(np.diff(offsets) // 4)
    sorted_keys = np.sort(
        keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    )
    order = sorted_keys.astype(np.uint32)
    key_counts = np.diff(run_offsets(sorted_keys >> 32))
    is_shared_in_block = get_bytes_and_offsets(block_keys["contested"])[0].view(bool)
    order = order[np.repeat(key_counts > 1, key_counts) | is_shared_in_block[order]]
    if not len(order):
        return
    doc_ids = get_bytes_and_offsets(block_keys["docs"])[0].view(np.int64)[order]
    chunk_idx = (
        get_bytes_and_offsets(block_keys["pieces"])[0]
        .view(np.uint16)[order]
        .astype(np.int64)
    )
    chunk_ids = block_keys["block"].to_numpy()[row_idx[order]] + (
        chunk_idx << _PIECE_SHIFT
    )
    group_offsets = run_offsets(keys[order])

    def min_over_key(values: np.ndarray) -> np.ndarray:
        return np.repeat(
            np.minimum.reduceat(values, group_offsets[:-1]), np.diff(group_offsets)
        )

    owner_ids = min_over_key(
        np.where(doc_ids == min_over_key(doc_ids), chunk_ids, np.iinfo(np.int64).max)
    )
    input_order = np.argsort(order)
    order = order[input_order]
    owner_ids = owner_ids[input_order]
    offsets = run_offsets(row_idx[order])
    block_tasks = block_keys.select(["block", "task"]).take(
        row_idx[order[offsets[:-1]]]
    )
    owner_columns = [
        to_binary_array(keys[order], offsets),
        to_binary_array(owner_ids, offsets),
    ]
    yield pa.record_batch(
        [*block_tasks.columns, *owner_columns], ["block", "task", "keys", "owners"]
    )


def _extract_fragments(
    packed_block: pa.Table,
    key_owners: pa.Table,
    hasher: _MinimizerHasher,
    num_tasks: int,
) -> pa.Table:
    block = _unpack_block(packed_block, 0)
    chunk_idx, starts, window_counts, keys = hasher.runs(block, num_tasks)
    shared_keys, offsets = get_bytes_and_offsets(key_owners["keys"].combine_chunks())
    task_ids = np.repeat(
        key_owners["task"].to_numpy().astype(np.uint64), np.diff(offsets) // 4
    )
    match_idx = pc.index_in(
        pa.array(keys), pa.array(task_ids << 32 | shared_keys.view(np.uint32))
    )
    is_shared = match_idx.is_valid().to_numpy(zero_copy_only=False)
    owner_ids = get_bytes_and_offsets(key_owners["owners"].combine_chunks())[0].view(
        np.int64
    )
    owner_ids = owner_ids[match_idx.drop_null().to_numpy()]
    chunk_idx, starts, window_counts = (
        chunk_idx[is_shared],
        starts[is_shared],
        window_counts[is_shared],
    )
    fragment_offsets = run_offsets(
        owner_ids, starts - lengths_to_offsets(window_counts)[:-1]
    )
    lengths = segment_sums(window_counts, fragment_offsets) + hasher.window - 1
    owner_ids, chunk_idx, starts = (
        values[fragment_offsets[:-1]] for values in (owner_ids, chunk_idx, starts)
    )
    return pa.table(
        {
            "owner": owner_ids,
            "lead": owner_ids == block["block"] + (chunk_idx << _PIECE_SHIFT),
            "doc_id": block["doc_ids"][chunk_idx],
            "start": block["starts"][chunk_idx]
            + starts
            - lengths_to_offsets(block["lengths"])[chunk_idx],
            "data": to_binary_array(
                block["data"][concat_ranges(starts, lengths)],
                lengths_to_offsets(lengths),
            ),
        }
    )


def _sort_fragments(fragments: DataFrame, window: int, slice_bytes: int) -> DataFrame:
    """Suffix-sort fragments by owner, salting skewed owners into slices.

    Returns runs of windows as ``doc_id``, ``start`` and ``length``. ``data`` is null for duplicate
    runs and holds the bytes of unresolved ones.
    """
    num_slices = ceil(F.sum(length("data")) / slice_bytes).alias("slices")
    slice_counts = fragments.filter("NOT lead").groupBy("owner").agg(num_slices)
    salted = (
        MeasuredTable(slice_counts.filter("slices > 1"))
        .lookup(
            fragments.withColumn("draw", xxhash64(monotonically_increasing_id())),
            ["owner"],
        )
        .fillna(1, "slices")
        .selectExpr(
            *fragments.columns,
            "slices > 1 AS sliced",
            "explode(if(lead, sequence(0L, slices - 1), array(pmod(draw, slices)))) AS slice",
        )
    )
    partitioned = salted.repartition("owner", "slice").sortWithinPartitions(
        "owner", "slice"
    )
    return partitioned.mapInArrow(
        lambda batches: _find_duplicate_windows(batches, window),
        "doc_id long, start long, length long, data binary",
    )


def _find_duplicate_windows(batches: Batches, window: int) -> Batches:
    for batch in split_batches_by_group(
        batches, ["owner", "slice"], "data", _CACHED_BYTES
    ):
        data, offsets = get_bytes_and_offsets(batch["data"])
        doc_ids = batch["doc_id"].to_numpy()
        offset_deltas = batch["start"].to_numpy() - offsets[:-1]
        window_counts = np.diff(offsets) - window + 1
        starts = concat_ranges(offsets[:-1], window_counts)
        row_idx = owners(window_counts)
        canonical_pos = sort_suffixes(data, starts, window)[1][starts]

        min_doc_id = np.full(len(data), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_id, canonical_pos, doc_ids[row_idx])
        is_duplicate = doc_ids[row_idx] > min_doc_id[canonical_pos]
        # No document before the owner has the key, so any window found in the owner is resolved.
        is_resolved = np.zeros(len(data), bool)
        is_resolved[
            canonical_pos[
                pc.or_(batch["lead"], pc.invert(batch["sliced"])).to_numpy(False)[
                    row_idx
                ]
            ]
        ] = True

        for mask, is_unresolved in (
            (is_duplicate, False),
            (~is_duplicate & ~is_resolved[canonical_pos], True),
        ):
            window_idx = np.flatnonzero(mask)
            runs = run_offsets(starts[window_idx] - np.arange(len(window_idx)))
            first_windows = window_idx[runs[:-1]]
            lengths = np.diff(runs) + window - 1
            span_rows = row_idx[first_windows]
            span_starts = starts[first_windows]
            text = pa.nulls(len(span_rows), pa.binary())
            if is_unresolved:
                text = to_binary_array(
                    data[concat_ranges(span_starts, lengths)],
                    lengths_to_offsets(lengths),
                )
            if len(span_rows):
                columns = [
                    doc_ids[span_rows],
                    offset_deltas[span_rows] + span_starts,
                    lengths,
                    text,
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "length", "data"])


def _remove_spans(batches: Batches) -> Batches:
    """Merge overlapping or adjacent spans and remove them from each text."""
    for batch in split_batches(batches, _BLOCK_BYTES):
        data, offsets = get_bytes_and_offsets(batch["text"])
        row_idx = owners(pc.list_value_length(batch["spans"]).fill_null(0).to_numpy())
        starts, lengths = (
            field.to_numpy() for field in batch["spans"].flatten().flatten()
        )
        starts = offsets[row_idx] + starts
        ends = np.minimum(starts + lengths, offsets[row_idx + 1])
        order = np.flatnonzero(starts < ends)
        order = order[np.argsort(starts[order])]
        row_idx = row_idx[order]
        starts = starts[order]
        max_ends = np.maximum.accumulate(ends[order])
        runs = run_offsets(row_idx, np.cumsum(starts > np.roll(max_ends, 1)))
        row_idx = row_idx[runs[:-1]]
        starts = starts[runs[:-1]]
        ends = max_ends[runs[1:] - 1]

        boundaries = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        span_offsets = np.searchsorted(row_idx, np.arange(len(offsets)))
        spans = pa.StructArray.from_arrays(
            [starts - offsets[row_idx], ends - starts], ["start", "length"]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": to_list_array(spans, span_offsets),
                "kept": to_binary_array(
                    data[keep_mask],
                    offsets - lengths_to_offsets(ends - starts)[span_offsets],
                ),
            }
        )
