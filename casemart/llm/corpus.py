"""The corpus schema shared by all operators, with batching and tokenization helpers.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Other columns are never
read, regardless of name, and filters pass them through unchanged.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, crc32, length, lit

from casemart.llm.arrays import lengths_to_offsets, run_offsets, segment_sums, slices

Batches = Iterator[pa.RecordBatch]

WHITESPACE = " \t\n\v\f\r"
# The executor and its Python worker each hold a batch, which by default may be 64 MB of text.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(3 << 20)}
# Per-row overhead added to size estimates, so that batches of empty texts are bounded too.
_ROW_BYTES = 256


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select rows with a non-null ``doc_id``, replacing null text with an empty string."""
    text = coalesce(col("text").cast("string"), lit("")).alias("text")
    return docs.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("long"), text, *extra_cols
    )


def recompute_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the current text, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", length("text").cast("long"))


def assign_fold(num_folds: int) -> Column:
    """Return a document's evaluation fold: the CRC-32 of its id string, modulo ``num_folds``."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def split_batches(batches: Batches, target_bytes: int, column: str = "text") -> Batches:
    """Split batches at row boundaries into slices with about ``target_bytes`` in ``column``."""
    for batch in batches:
        row_sizes = pc.binary_length(batch[column]).to_numpy() + _ROW_BYTES
        for start, end in slices(row_sizes, target_bytes):
            yield batch.slice(start, end - start)


def coalesce_batches(batches: Batches, target_bytes: int) -> Batches:
    """Concatenate consecutive batches until they reach ``target_bytes``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            combined = pa.concat_batches(buffer)
            buffer = []
            buffered_bytes = 0
            yield combined
    if buffer:
        yield pa.concat_batches(buffer)


def split_batches_by_group(
    batches: Batches, keys: list[str], column: str, target_bytes: int
) -> Batches:
    """Like :func:`split_batches`, but keep consecutive rows with equal integer keys together.

    The caller must ensure that group sizes are bounded.
    """
    pending = None
    for batch in batches:
        rows = pa.concat_batches([pending, batch]) if pending else batch
        bounds = run_offsets(*(rows[key].to_numpy() for key in keys))
        group_sizes = segment_sums(
            pc.binary_length(rows[column]).to_numpy(), bounds, np.int64
        )
        *complete, pending = (
            rows[bounds[start] : bounds[end]]
            for start, end in slices(group_sizes, target_bytes)
        )
        yield from complete
    if pending:
        yield pending


def release_freed_memory() -> None:
    """Release unused allocator memory, which accumulates as workers are reused across tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


class TokenizedWords:
    """Dictionary-encoded words from texts that are ASCII-lowercased and split on ASCII whitespace.

    ``distinct`` is the vocabulary, ``codes`` are indices into it, and ``offsets`` mark the text
    boundaries in ``codes``.
    """

    def __init__(self, texts: pa.Array) -> None:
        word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        encoded = word_lists.flatten().dictionary_encode()
        self.distinct = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.offsets = lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
        self._drop_empty()

    def keep_letters_and_digits(self) -> None:
        """Apply NFKD, lowercase, and strip non-alphanumerics. ``distinct`` may gain duplicates."""
        normalized = pc.utf8_lower(pc.utf8_normalize(self.distinct, "NFKD"))
        self.distinct = pc.replace_substring_regex(normalized, r"[^\p{L}\p{N}]+", "")
        self._drop_empty()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word of each text."""
        vocabulary = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            self.codes
        ]

    def _drop_empty(self) -> None:
        is_empty = pc.binary_length(self.distinct).to_numpy() == 0
        if is_empty.any():
            empty_indices = np.flatnonzero(is_empty[self.codes])
            self.offsets = self.offsets - np.searchsorted(empty_indices, self.offsets)
            self.codes = np.delete(self.codes, empty_indices)
