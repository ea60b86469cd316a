"""Hashed character n-gram features and logistic regression for the corpus classifiers."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from casemart.llm.arrays import (
    GOLDEN_RATIO_64,
    get_bytes_and_offsets,
    lengths_to_offsets,
    owners,
    run_offsets,
    segment_sums,
    concat_ranges,
)


@dataclass(frozen=True)
class SparseRows:
    """A CSR sparse matrix: ``offsets`` marks the row boundaries in ``columns`` and ``values``."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return segment_sums(
            weights.take(self.columns, axis=0) * self.values[:, None], self.offsets
        )

    def take(self, rows: np.ndarray) -> "SparseRows":
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        indices = concat_ranges(self.offsets[rows], lengths)
        return SparseRows(
            lengths_to_offsets(lengths), self.columns[indices], self.values[indices]
        )


@dataclass(frozen=True)
class NgramHasher:
    """Hashes character n-grams of length ``shortest`` to ``longest`` into ``2**bits`` columns."""

    shortest: int
    longest: int
    bits: int

    def features(self, fields: Sequence[pa.Array]) -> SparseRows:
        """Return L2-normalized rows holding the square roots of relative n-gram frequencies.

        Each field is a non-null string column whose n-grams are hashed with a separate seed.
        """
        n_rows = len(fields[0])
        dtype = np.uint32 if n_rows << self.bits <= 1 << 32 else np.uint64
        parts = [
            part
            for i, field in enumerate(fields)
            for part in self._cells(field, i, dtype)
        ]
        cells = np.concatenate(parts)
        cells.sort()
        runs = run_offsets(cells)
        cells, counts = cells[runs[:-1]], np.diff(runs)
        offsets = np.searchsorted(
            cells >> self.bits, np.arange(n_rows + 1, dtype=dtype)
        )
        row_totals = np.repeat(np.diff(runs[offsets]), np.diff(offsets))
        columns = (cells & dtype((1 << self.bits) - 1)).astype(np.int32)
        return SparseRows(
            offsets, columns, np.sqrt(counts / row_totals, dtype=np.float32)
        )

    def _cells(
        self, strings: pa.Array, field_idx: int, dtype: type
    ) -> list[np.ndarray]:
        """Return one array per n-gram length, packing each n-gram's row and column into an int."""
        text = get_bytes_and_offsets(strings)[0].tobytes().decode()
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        rows = owners(pc.utf8_length(strings).to_numpy()).astype(dtype) << self.bits
        hashes = np.full(len(code_points), field_idx << 32, np.uint64)
        cells_by_length = []
        for offset in range(min(self.longest, len(code_points) + 1)):
            end = len(code_points) - offset
            hashes = (hashes[:end] ^ code_points[offset:]) * GOLDEN_RATIO_64
            if offset + 1 >= self.shortest:
                cells = rows[:end] | (hashes >> (64 - self.bits)).astype(dtype)
                cells_by_length.append(cells[rows[:end] == rows[offset:]])
        return cells_by_length or [rows[:0]]


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


@dataclass(frozen=True)
class LogisticModel:
    """Several independent logistic regressions over the same features, one per column."""

    weights: np.ndarray
    bias: np.ndarray

    def margins(self, features: SparseRows) -> np.ndarray:
        return features.times(self.weights) + self.bias


def fit_logistic(
    features: SparseRows,
    targets: np.ndarray,
    hash_bits: int,
    target_steps: int = 200,
    batch_size: int = 64,
    learning_rate: float = 0.5,
) -> LogisticModel:
    """Fit each binary ``targets`` column with AdaGrad for at least three epochs. Deterministic."""
    n_rows, n_outputs = targets.shape
    model = LogisticModel(
        np.zeros((1 << hash_bits, n_outputs), np.float32),
        np.zeros(n_outputs, np.float32),
    )
    grad_sq_sum = np.full_like(model.weights, 0.01)
    rng = np.random.default_rng(0)
    batch_starts = range(0, n_rows, batch_size)
    for _ in range(max(3, target_steps // max(len(batch_starts), 1))):
        shuffled_idx = rng.permutation(n_rows)
        for start in batch_starts:
            batch_idx = shuffled_idx[start : start + batch_size]
            batch = features.take(batch_idx)
            errors = sigmoid(model.margins(batch)) - targets[batch_idx]
            active_cols, inverse = np.unique(batch.columns, return_inverse=True)
            grad_terms = errors.T[:, owners(np.diff(batch.offsets))] * batch.values
            grad = np.stack(
                [np.bincount(inverse, terms, len(active_cols)) for terms in grad_terms],
                axis=1,
            )
            grad_sq_sum[active_cols] += grad**2
            model.weights[active_cols] -= (
                learning_rate * grad / np.sqrt(grad_sq_sum[active_cols])
            )
            model.bias[:] -= 0.1 * errors.mean(axis=0)
    return model
