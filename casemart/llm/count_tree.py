"""An R-tree over count vectors, self-joined to find candidate pairs of similar sets.

Each set's tokens are hashed into groups, and the per-group counts form a point. The overlap of two
sets is at most the sum of their element-wise minima. A node's upper corner bounds that sum for
every point in its subtree, so entire node pairs can be pruned at once.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from casemart.llm.arrays import owners

_FAN_OUT = 8
_MAX_GROUPS = 1024
_NODE_PAIRS_PER_STEP = 64
_CHILD_A, _CHILD_B = np.divmod(np.arange(_FAN_OUT**2), _FAN_OUT)


def is_similar(
    overlap: np.ndarray, size_sums: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Check whether set pairs meet the Jaccard threshold, given their overlap and summed sizes."""
    return (
        overlap * threshold.denominator >= (size_sums - overlap) * threshold.numerator
    )


def assign_token_groups(tokens: np.ndarray, num_groups: int | np.ndarray) -> np.ndarray:
    """Map each token hash to a group, preserving sort order."""
    return (tokens >> 32).view(np.int64) * num_groups >> 32


def build_count_vectors(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build a count vector for each consecutive set, with about two tokens per group."""
    num_groups = min(max(len(tokens) // len(sizes) // 2, 16), _MAX_GROUPS)
    flat_indices = owners(sizes) * num_groups + assign_token_groups(tokens, num_groups)
    counts = np.bincount(flat_indices, minlength=len(sizes) * num_groups)
    return counts.astype(np.min_scalar_type(counts.max())).reshape(-1, num_groups)


class CountTree:
    """A bulk-loaded R-tree. Each level stores its nodes' upper corners and min/max set sizes."""

    def __init__(self, points: np.ndarray) -> None:
        sizes = points.sum(axis=1, dtype=np.int64)
        self._order = _bulk_load_order(points, sizes, np.arange(len(points)))
        self._levels = [(points[self._order], sizes[self._order], sizes[self._order])]
        while len(self._levels[-1][0]) > _FAN_OUT:
            corners, min_sizes, max_sizes = self._levels[-1]
            starts = np.arange(0, len(corners), _FAN_OUT)
            reduce_max = np.maximum.reduceat
            reduce_min = np.minimum.reduceat
            self._levels.append(
                (
                    reduce_max(corners, starts),
                    reduce_min(min_sizes, starts),
                    reduce_max(max_sizes, starts),
                )
            )

    def close_pairs(
        self, threshold: Fraction, labels: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield small batches of candidate pairs that the overlap bound cannot prune.

        Pairs with equal ``labels`` are skipped. The caller may merge labels during iteration.
        """
        root = np.zeros(1, np.int64)
        stack = [(len(self._levels) - 1, root, root)]
        while stack:
            level, a, b = stack.pop()
            corners, min_sizes, max_sizes = self._levels[level]
            a = (a[:, None] * _FAN_OUT + _CHILD_A).ravel()
            b = (b[:, None] * _FAN_OUT + _CHILD_B).ravel()
            a, b = _filter_pairs((a <= b) & (b < len(corners)), a, b)
            if level == 0:
                a, b = _filter_pairs(
                    labels[self._order[a]] != labels[self._order[b]], a, b
                )
            bound = np.minimum(corners[a], corners[b]).sum(axis=1, dtype=np.uint32)
            bound = np.minimum(bound, np.minimum(max_sizes[a], max_sizes[b]))
            a, b = _filter_pairs(
                is_similar(bound, min_sizes[a] + min_sizes[b], threshold), a, b
            )
            if level:
                for start in range(0, len(a), _NODE_PAIRS_PER_STEP):
                    batch = slice(start, start + _NODE_PAIRS_PER_STEP)
                    stack.append((level - 1, a[batch], b[batch]))
            elif len(a):
                yield self._order[a], self._order[b]


def _filter_pairs(
    mask: np.ndarray, a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return a[mask], b[mask]


def _bulk_load_order(
    points: np.ndarray, sizes: np.ndarray, indices: np.ndarray
) -> np.ndarray:
    """Order points for tight node bounds by recursively splitting on the highest-variance axis."""
    if len(indices) <= _FAN_OUT:
        return indices
    coords = np.column_stack([sizes[indices], points[indices]])
    indices = indices[np.argsort(coords[:, coords.var(axis=0).argmax()], kind="stable")]
    halves = np.split(indices, [1 << (len(indices) - 1).bit_length() - 1])
    return np.concatenate([_bulk_load_order(points, sizes, half) for half in halves])
