"""Sort suffixes to a fixed depth with mergesort, using polynomial hashes for comparisons.

Prefix hashes test two substrings for equality in constant time. A binary search over that test
finds the longest common prefix (LCP) of two suffixes, and the next byte determines their order. The
result is verified against the raw bytes, and a hash collision triggers a retry with another base.
"""

from itertools import count

import numpy as np

from casemart.llm.arrays import sliding_uint64_view, mix64, run_offsets, concat_ranges

_VERIFY_BATCH_SIZE = 1 << 14


class PrefixHashes:
    """Polynomial hashes, modulo 2**64, of every prefix of a byte array."""

    def __init__(self, data: np.ndarray, base: int) -> None:
        self._data, self._base = data, base
        self._powers = self._powers_of(base)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers, out=self._sums[1:])

    def of_all(self, length: int) -> np.ndarray:
        """Return the rolling hash of the ``length``-byte substring at every position."""
        inverses = self._powers_of(pow(self._base, -1, 2**64))[
            : len(self._data) - length + 1
        ]
        return (self._sums[length:] - self._sums[:-length]) * inverses

    def compare(self, a: np.ndarray, b: np.ndarray, depth: int) -> np.ndarray:
        """Compare the suffixes at ``a`` and ``b`` pairwise by their first ``depth`` bytes.

        Each result is negative if ``a`` sorts first, zero if equal and positive otherwise.
        """
        sums, scale_a, scale_b = self._sums, self._powers[b], self._powers[a]
        start_diff = sums[a] * scale_a - sums[b] * scale_b

        def prefixes_match(length: np.ndarray | int) -> np.ndarray:
            return sums[a + length] * scale_a - sums[b + length] * scale_b == start_diff

        comparison = np.zeros(len(a), np.int16)
        unequal = np.flatnonzero(~prefixes_match(depth))
        a, b, scale_a, scale_b, start_diff = (
            values[unequal] for values in (a, b, scale_a, scale_b, start_diff)
        )
        lcp, span = np.zeros(len(a), np.int64), depth
        while span > 1:
            lcp += prefixes_match(lcp + span // 2) * (span // 2)
            span -= span // 2
        comparison[unequal] = self._data[a + lcp].astype(np.int16) - self._data[b + lcp]
        return comparison

    def _powers_of(self, base: int) -> np.ndarray:
        return np.cumprod(np.full(len(self._data), base, np.uint64))


def hash_base(attempt: int) -> int:
    """Return a base congruent to 3 mod 8, which has maximal multiplicative order mod 2**64."""
    return int(mix64(np.array([attempt]))[0]) & ~7 | 3


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int, initial_base: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes.

    Each suffix must have at least ``depth`` bytes, and ``depth`` must be at least 8.

    Returns the deduplicated suffix array, with one canonical position per distinct substring, and
    an array that maps every position in ``data`` to its canonical position.
    """
    for attempt in count():
        base = initial_base if initial_base and not attempt else hash_base(attempt)
        suffix_array, canonical_pos = _mergesort(
            data, starts, depth, PrefixHashes(data, base)
        )
        strings = np.ndarray(len(data) - depth + 1, f"S{depth}", data, strides=(1,))
        duplicates = starts[canonical_pos[starts] != starts]
        if _all_pairs_satisfy(np.less, strings, suffix_array[:-1], suffix_array[1:]):
            if _all_pairs_satisfy(
                np.equal, strings, duplicates, canonical_pos[duplicates]
            ):
                return suffix_array, canonical_pos


def _mergesort(
    data: np.ndarray, starts: np.ndarray, depth: int, hashes: PrefixHashes
) -> tuple[np.ndarray, np.ndarray]:
    """Bucket suffixes by leading bytes, then run a bottom-up mergesort on all buckets at once.

    Duplicates are dropped during each merge, which keeps runs short on repetitive input.
    """
    bits = len(data).bit_length()
    keys = sliding_uint64_view(data, ">")[starts].astype(np.uint64) >> bits << bits
    keys |= starts.view(np.uint64)
    keys.sort()
    positions = (keys & np.uint64((1 << bits) - 1)).view(np.int64)
    sizes = np.diff(run_offsets(keys >> bits))
    idx_in_bucket = concat_ranges(0, sizes)
    bucket_size = np.repeat(sizes, sizes)

    active = np.arange(len(positions))
    done = []
    duplicate_pairs = []
    width = 1
    while len(active):
        is_sorted = bucket_size[active] <= width
        done.append(active[is_sorted])
        active = active[~is_sorted]
        is_right = idx_in_bucket[active] & width > 0
        left, right = active[~is_right], active[is_right]
        # Runs retain their original indices, which can be used to locate the matching left run.
        run_start = right - (idx_in_bucket[right] & (2 * width - 1))
        low = np.searchsorted(left, run_start)
        high = np.flatnonzero(is_right) - np.arange(len(right))
        is_duplicate = _binary_search(
            hashes, depth, positions[left], positions[right], low, high
        )
        duplicate_pairs.append(
            (positions[right[is_duplicate]], positions[left[low[is_duplicate]]])
        )
        active = np.insert(left, low[~is_duplicate], right[~is_duplicate])
        width = 2 * width

    canonical_pos = np.arange(len(data))
    for duplicates, retained in reversed(duplicate_pairs):
        canonical_pos[duplicates] = canonical_pos[retained]
    done = np.concatenate(done)
    return (
        positions[done[np.argsort(done - idx_in_bucket[done], kind="stable")]],
        canonical_pos,
    )


def _binary_search(
    hashes: PrefixHashes, depth: int, sorted_suffixes, targets, low, high
) -> np.ndarray:
    """Search ``sorted_suffixes[low:high]`` for each target and return a mask of those found.

    Updates both bounds in place, leaving ``low`` at the match or insertion point.
    """
    found = np.zeros(len(targets), bool)
    active = np.arange(len(targets))
    while len(active):
        lo, hi = low[active], high[active]
        mid = (lo + hi) >> 1
        comparison = hashes.compare(targets[active], sorted_suffixes[mid], depth)
        low[active] = lo = np.where(comparison < 0, lo, mid + (comparison > 0))
        high[active] = hi = np.where(comparison > 0, hi, mid)
        found[active] = comparison == 0
        active = active[lo < hi]
    return found


def _all_pairs_satisfy(
    predicate: np.ufunc, strings: np.ndarray, a: np.ndarray, b: np.ndarray
) -> bool:
    batches = (
        slice(start, start + _VERIFY_BATCH_SIZE)
        for start in range(0, len(a), _VERIFY_BATCH_SIZE)
    )
    return all(
        predicate(strings[a[batch]], strings[b[batch]]).all() for batch in batches
    )
