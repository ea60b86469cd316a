"""Pack documents into training sequences in ``doc_id`` order, using minimum-cost cut points.

Documents are concatenated into one token stream, which can be cut at document or sentence
boundaries. The cost of a sequence is its padding, plus a penalty if it ends inside a document.
The minimum cost of a cut depends only on the cuts at most one window before it, so dynamic
programming with a monotonic queue finds the optimum in linear time. Contiguous ``doc_id`` ranges
are packed in parallel, so a sequence never spans two ranges.
"""

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import crc32, expr
from tokenizers import Tokenizer

from casemart.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    to_list_array,
    run_offsets,
)
from casemart.llm.corpus import (
    SMALL_BATCH_CONF,
    Batches,
    coalesce_batches,
    select_id_and_text,
)
from casemart.llm.id_ranges import IdRanges
from casemart.llm.tokenizing import DocumentEncoder
from casemart.workspace import stage

_PIECE_FIELDS = ["doc_id", "start", "length", "offset", "doc_tokens"]
_PIECES_SCHEMA = (
    f"array<struct<{', '.join(f'{field}: long' for field in _PIECE_FIELDS)}>>"
)
_SEQUENCES_PER_BATCH = 256
# Ranges whose token IDs exceed this many bytes are packed in multiple blocks.
_SOLVER_BLOCK_BYTES = 24 << 20
_SENTENCE_END_PATTERN = re.compile(r"[.!?…][\"'”’»)\]]*(</w>)?$")
_SENTENCE_BREAK_PATTERN = re.compile(r"[\n。！？]|[.!?]</w>")


@dataclass(frozen=True)
class PackingConfig:
    """Context window size and penalties for splitting a document, measured in padding tokens.

    A sentence is split only if it is longer than ``mid_sentence_penalty`` or ``window``.
    """

    window: int = 2048
    sentence_penalty: int = 24
    mid_sentence_penalty: int = 64


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    config: PackingConfig = PackingConfig(),
    range_bytes: int = 8 << 20,
) -> DataFrame:
    """Tokenize documents and pack them into training sequences.

    Returns one row per sequence, with columns ``sequence_id`` (sequential from 0), ``n_tokens``,
    ``ids`` and ``pieces``. ``ids`` is unpadded binary, with each token ID encoded as a
    little-endian unsigned 32-bit integer. Each piece records its ``doc_id``, its ``start`` in the
    document, its ``length``, its ``offset`` in the sequence and the document's total token count
    (``doc_tokens``). Each ``doc_id`` range covers about ``range_bytes`` of text.

    ``end_id`` is appended to every document, so null or empty text produces only that token. Long
    documents span as many sequences as needed. Rows with a null ``doc_id`` are dropped, and rows
    with a duplicate ``doc_id`` are all packed, ordered by their token IDs. Ties between equal-cost
    cuts are broken in favor of the later cut. An empty corpus produces no sequences.
    """
    texts_df = select_id_and_text(docs)
    encoder = DocumentEncoder(tokenizer, end_id)
    dtype = encoder.dtype
    ranges = IdRanges(texts_df, range_bytes)
    detector = SentenceBoundaryDetector(tokenizer, encoder.vocabulary_size)

    def tokenize_partition(batches: Batches) -> Batches:
        for batch, token_ids, offsets in encoder.encode(batches):
            doc_ids = batch["doc_id"].to_numpy()
            columns = [ranges.of(doc_ids), doc_ids, to_binary_array(token_ids, offsets)]
            yield pa.record_batch(columns, ["range", "doc_id", "ids"])

    def pack_partition(batches: Batches) -> Batches:
        sequence_count = 0
        for batch in coalesce_batches(batches, _SOLVER_BLOCK_BYTES):
            for sequences in _build_sequences(
                batch, dtype, detector, config, sequence_count
            ):
                sequence_count += len(sequences)
                yield sequences

    tokens_df = texts_df.mapInArrow(
        tokenize_partition, "range int, doc_id long, ids binary"
    )
    packed_df = ranges.in_order(tokens_df, "ids").mapInArrow(
        pack_partition,
        f"range int, number long, n_tokens long, ids binary, pieces {_PIECES_SCHEMA}",
    )
    packed_df = stage(packed_df, "zstd", settings=SMALL_BATCH_CONF)
    return ranges.with_totals_before(packed_df, "1").selectExpr(
        "before + number AS sequence_id", "n_tokens", "ids", "pieces"
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its ``sequence_id``, token ``ids`` and ``ids_crc32``."""
    pieces_df = sequences.selectExpr("sequence_id", "ids", "inline(pieces)")
    pieces_df = pieces_df.withColumn(
        "ids", expr("substring(ids, int(4 * offset + 1), int(4 * length))")
    )
    return pieces_df.withColumn("ids_crc32", crc32("ids")).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


class SentenceBoundaryDetector:
    """Detects sentence boundaries in a token stream from the decoded text of each token."""

    def __init__(self, tokenizer: Tokenizer, size: int) -> None:
        token_texts = [tokenizer.decode([token_id]) for token_id in range(size)]
        self._breaks = np.array(
            [bool(_SENTENCE_BREAK_PATTERN.search(text)) for text in token_texts]
        )
        self._may_end = self._breaks | [
            bool(_SENTENCE_END_PATTERN.search(text)) for text in token_texts
        ]
        self._spaced = np.array([text.startswith(" ") for text in token_texts])

    def find(self, token_ids: np.ndarray) -> np.ndarray:
        """Return the positions after a line break, or between terminal punctuation and a space."""
        candidates = np.flatnonzero(self._may_end[token_ids[:-1]]) + 1
        return candidates[
            self._breaks[token_ids[candidates - 1]]
            | self._spaced[token_ids[candidates]]
        ]


def find_optimal_cuts(
    positions: list[int], penalties: list[int], window: int
) -> list[int]:
    """Return the cuts from 0 to the last position that minimize total padding and penalties.

    Positions must be ascending and at most ``window`` apart. A sequence from cut ``i`` to cut ``j``
    costs ``window - (p[j] - p[i]) + penalty[j]``, so with ``key = cost + p`` the best predecessor
    ``i`` has the minimum key in the window. A monotonic queue tracks this sliding window minimum.
    """
    queue = deque([(0, 0, None)])
    for position, penalty in zip(positions, penalties):
        while queue[0][1] < position - window:
            queue.popleft()
        predecessor = queue[0]
        key = predecessor[0] + window + penalty
        while queue[-1][0] >= key:
            queue.pop()
        queue.append((key, position, predecessor))
    cuts, node = [], queue[-1]
    while node:
        _, position, node = node
        cuts.append(position)
    return cuts[::-1]


def find_candidate_cuts(
    doc_bounds: np.ndarray, sentence_ends: np.ndarray, config: PackingConfig
) -> tuple[list[int], list[int]]:
    """Return the positions at which a sequence may end, and their penalties.

    Moving a mid-sentence cut later never increases the cost, so the only mid-sentence candidates
    are those exactly one window after another cut.
    """
    bounds = np.sort(np.concatenate([doc_bounds, sentence_ends]))
    bounds = bounds[run_offsets(bounds)[:-1]]
    is_splittable = np.diff(bounds, append=0) > min(
        config.mid_sentence_penalty, config.window
    )
    candidates = [bounds]
    while len(candidates[-1]):
        window_ends = candidates[-1] + config.window
        sentence_idx = np.searchsorted(bounds, window_ends, side="right") - 1
        candidates.append(
            window_ends[
                is_splittable[sentence_idx] & (window_ends > bounds[sentence_idx])
            ]
        )
    positions = np.sort(np.concatenate(candidates))
    penalties = np.full(len(positions), config.mid_sentence_penalty)
    penalties[np.searchsorted(positions, bounds)] = config.sentence_penalty
    penalties[np.searchsorted(positions, doc_bounds)] = 0
    return positions[1:].tolist(), penalties[1:].tolist()


def _build_sequences(
    batch: pa.RecordBatch,
    dtype: np.dtype,
    detector: SentenceBoundaryDetector,
    config: PackingConfig,
    start_index: int,
) -> Iterator[pa.RecordBatch]:
    token_bytes, doc_bounds = get_bytes_and_offsets(batch["ids"])
    token_ids = token_bytes.view(dtype)
    doc_bounds = doc_bounds // dtype.itemsize
    candidates = find_candidate_cuts(doc_bounds, detector.find(token_ids), config)
    cuts = np.array(find_optimal_cuts(*candidates, config.window))

    piece_bounds = np.union1d(cuts, doc_bounds)
    piece_starts = piece_bounds[:-1]
    doc_idx = np.searchsorted(doc_bounds, piece_starts, side="right") - 1
    sequence_idx = np.searchsorted(cuts, piece_starts, side="right") - 1
    fields = [
        batch["doc_id"].take(doc_idx),
        piece_starts - doc_bounds[doc_idx],
        np.diff(piece_bounds),
        piece_starts - cuts[sequence_idx],
        np.diff(doc_bounds)[doc_idx],
    ]
    pieces = pa.StructArray.from_arrays(fields, _PIECE_FIELDS)
    sequence_count = len(cuts) - 1
    sequences = pa.record_batch(
        {
            "range": pa.repeat(batch["range"][0], sequence_count),
            "number": start_index + np.arange(sequence_count),
            "n_tokens": np.diff(cuts),
            "ids": to_binary_array(token_ids.astype("<u4"), cuts),
            "pieces": to_list_array(pieces, np.searchsorted(piece_bounds, cuts)),
        }
    )
    for start in range(0, sequence_count, _SEQUENCES_PER_BATCH):
        yield sequences.slice(start, _SEQUENCES_PER_BATCH)
