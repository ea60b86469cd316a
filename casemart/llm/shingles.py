"""Word shingle sets, and the signatures used as blocking keys in a set similarity join."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from casemart.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    owners,
    segment_sums,
    concat_ranges,
)
from casemart.llm.corpus import TokenizedWords
from casemart.llm.count_tree import assign_token_groups


@dataclass(frozen=True)
class ShingleSimilarity:
    """Texts match if their ``words``-word shingle sets have Jaccard similarity >= ``threshold``."""

    words: int = 5
    threshold: float = 0.8

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, and the per-text offsets.

    A text with fewer than ``width`` words yields a single shingle, or none if it has no words.
    """
    words = TokenizedWords(texts)
    lengths = np.diff(words.offsets)
    padding = width - 1
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
    rolling_hashes = padded[padding:].copy()
    for lag in range(1, width):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += padded[padding - lag : -lag]
    counts = np.maximum(lengths - padding, lengths > 0)
    hashes = mix64(
        rolling_hashes[
            concat_ranges(lengths_to_offsets(lengths + padding)[:-1], counts)
        ]
    )
    offsets = lengths_to_offsets(counts)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    duplicate_idx = np.setdiff1d(np.flatnonzero(hashes[1:] == hashes[:-1]) + 1, offsets)
    return np.delete(hashes, duplicate_idx), offsets - np.searchsorted(
        duplicate_idx, offsets
    )


def compute_group_signatures(
    tokens: np.ndarray, offsets: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, ...]:
    """Compute signatures of each set's largest token groups, for each size class it can match in.

    A pair is compared in the size class of its smaller set, which determines the number of groups.
    Similar sets differ in few tokens, and therefore in few groups. Each set emits signatures for
    ``min_shared`` more groups than can differ, so similar sets share at least that many signatures.

    Returns the set index, size class and ``min_shared`` for each (set, class) pair, followed by the
    signatures and their offsets.
    """
    numerator, denominator = threshold.as_integer_ratio()
    sizes = np.diff(offsets)
    min_class = np.frexp(-(-sizes * numerator // denominator))[1]
    own_class = np.frexp(sizes)[1]
    n_classes = (own_class - min_class + 1) * (sizes > 0)
    set_idx = owners(n_classes)
    size_class = concat_ranges(min_class, n_classes)
    sizes = sizes[set_idx]
    max_size = (1 << size_class) - 1

    max_differing = max_size * (denominator - numerator) // numerator
    min_shared = 3 + max_differing // 16
    n_groups = max_differing * 5 // 4 + min_shared
    n_signatures = (
        np.minimum(sizes, max_size) * (denominator - numerator) // numerator
        + min_shared
    )

    tokens = tokens[concat_ranges(offsets[set_idx], sizes)]
    group_offsets = lengths_to_offsets(n_groups)
    group_idx = np.repeat(group_offsets[:-1], sizes) + assign_token_groups(
        tokens, np.repeat(n_groups, sizes)
    )
    group_sizes = np.bincount(group_idx, minlength=group_offsets[-1])
    group_salts = mix64(concat_ranges(size_class << 40, n_groups))
    signatures = segment_sums(tokens, lengths_to_offsets(group_sizes)) + group_salts
    largest_first = np.argsort((owners(n_groups) << 32) - group_sizes, kind="stable")
    selected = signatures[
        largest_first[concat_ranges(group_offsets[:-1], n_signatures)]
    ]
    return (
        set_idx,
        size_class,
        min_shared,
        selected.view(np.int64),
        lengths_to_offsets(n_signatures),
    )
