"""NumPy kernels for the per-character steps of :mod:`line_dedup`. Requires Python workers.

The algorithm is the same, but the hash functions differ, so different borderline pairs are missed.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, monotonically_increasing_id

from casemart.llm.arrays import GOLDEN_RATIO_64, mix64, slices, concat_ranges
from casemart.llm.corpus import WHITESPACE, Batches, split_batches, select_id_and_text
from casemart.llm.line_dedup import LineKernels, LineSimilarity

_BLOCK_BYTES = 1 << 16
_EMPTY_BIN = np.uint32(2**32 - 1)


def _hash_shingles(lines: list[str], chars: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes and the shingle count per line. A short line is one shingle."""
    # Lines never contain newlines, so newline padding cannot create a false shingle match.
    lines = [line.ljust(chars, "\n") for line in lines]
    hashes = np.frombuffer("".join(lines).encode("utf-32-le"), "<u4").astype(np.uint64)
    width = 1
    while width < chars:
        step = min(width, chars - width)
        prefix = hashes[:-step] * GOLDEN_RATIO_64
        prefix ^= prefix >> 32
        hashes = prefix * GOLDEN_RATIO_64 + hashes[step:]
        width = width + step
    lengths = np.fromiter(map(len, lines), np.int64)
    cross_line = concat_ranges(
        np.cumsum(lengths[:-1]) - chars + 1, np.full(len(lines) - 1, chars - 1)
    )
    return np.delete(hashes, cross_line) * GOLDEN_RATIO_64, lengths - chars + 1


def _compute_minhash_signatures(
    lines: list[str], chars: int, probe_order: np.ndarray
) -> np.ndarray:
    """Return the minimum hash in each bin for each line.

    Empty bins are densified by copying the first non-empty bin in their ``probe_order``.
    """
    hashes, counts = _hash_shingles(lines, chars)
    n_bins = len(probe_order)
    minima = np.full((len(lines), n_bins), _EMPTY_BIN)
    flat_idx = np.repeat(np.arange(len(lines)) * n_bins, counts)
    flat_idx += (hashes >> 32).view(np.int64) * n_bins >> 32
    np.minimum.at(minima.reshape(-1), flat_idx, hashes.astype(np.uint32) >> 1)
    rows, empty_bins = np.nonzero(minima == _EMPTY_BIN)
    probes = minima[rows[:, None], probe_order[empty_bins]]
    minima[rows, empty_bins] = probes[
        np.arange(len(rows)), (probes != _EMPTY_BIN).argmax(axis=1)
    ]
    return minima


def _compute_line_signatures(docs: DataFrame, similarity: LineSimilarity) -> DataFrame:
    bins = np.arange(similarity.bands * similarity.band_rows)
    probe_order = np.random.default_rng(0).permuted(
        np.tile(bins, (len(bins), 1)), axis=1
    )
    chars = similarity.shingle_chars
    bands = similarity.bands
    salts = mix64(bins) | 1
    columns = [
        "doc_id",
        "line_no",
        "fingerprint",
        "check",
        *(f"band_{n}" for n in range(bands)),
    ]

    def compute_signatures(batches: Batches) -> Batches:
        for block in split_batches(batches, 16 * _BLOCK_BYTES):
            records = [
                (doc_id, line_no, line.lower())
                for doc_id, text in zip(
                    block["doc_id"].to_pylist(), block["text"].to_pylist()
                )
                for line_no, raw_line in enumerate(text.split("\n"))
                if (line := raw_line.strip(WHITESPACE))
            ]
            if not records:
                continue
            doc_ids, line_numbers, lines = zip(*records)
            digests = b"".join(xxhash.xxh3_128_digest(line.encode()) for line in lines)
            chunks = slices(
                np.fromiter(map(len, lines), np.int64) + len(bins), _BLOCK_BYTES
            )
            minhashes = np.concatenate(
                [
                    _compute_minhash_signatures(lines[a:b], chars, probe_order)
                    for a, b in chunks
                ]
            )
            band_keys = (
                (minhashes * salts)
                .reshape(len(lines), bands, -1)
                .sum(axis=2)
                .view(np.int64)
            )
            fingerprints = np.frombuffer(digests, np.int64).reshape(-1, 2)
            yield pa.record_batch(
                [doc_ids, line_numbers, *fingerprints.T, *band_keys.T], columns
            )

    signatures = select_id_and_text(docs).mapInArrow(
        compute_signatures, ", ".join(f"{name} long" for name in columns)
    )
    return signatures.withColumn("occurrence", monotonically_increasing_id())


def _with_jaccard(pairs: DataFrame, chars: int) -> DataFrame:
    def score_pair(*lines: pa.Scalar) -> float:
        hashes, counts = _hash_shingles([line.as_py() for line in lines], chars)
        size_a, size_b, union_size = (
            np.count_nonzero(np.diff(np.sort(shingles))) + 1
            for shingles in (hashes[: counts[0]], hashes[counts[0] :], hashes)
        )
        return (size_a + size_b - union_size) / union_size

    @arrow_udf("double")
    def jaccard(lines_a: pa.Array, lines_b: pa.Array) -> pa.Array:
        return pa.array(map(score_pair, lines_a, lines_b), pa.float64())

    return pairs.withColumn("jaccard", jaccard("line_a", "line_b"))


NUMPY_KERNELS = LineKernels(_compute_line_signatures, _with_jaccard)
