"""A byte-level language model using online logistic context mixing (Mahoney, 2005).

Each bit is predicted from the earlier bits of its byte and the preceding 0 to 5 bytes. Each order
keeps exact counts of zeros and ones, which give logits. A mixer combines these using a weight set
gated by the confidence of the high-order contexts. An adaptive probability map refines the result.

Training is online, one block at a time: the model first predicts the block and updates the mixer
and map from its errors, and only then updates the counts. Windows are deduplicated per block.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from casemart.llm.arrays import (
    get_bytes_and_offsets,
    sliding_uint64_view,
    lengths_to_offsets,
    owners,
    run_offsets,
)

_NUM_ORDERS = 6
# Terminates each text and pads the context before its start. This byte never occurs in UTF-8.
_END_OF_TEXT = 0xFF
# A window packs the target into its top byte, then the context, newest first. Low bits are unused.
_FREE_BITS = 16
_BATCH_WINDOWS = 2048
_BATCHES_PER_LOOKUP = 64
_CACHED_ROWS = 4096
_CONFIDENCE_THRESHOLDS = (0, 3, 20, 200)
_GATED_ORDERS = 3
_NUM_GATES = 8 * (_GATED_ORDERS * len(_CONFIDENCE_THRESHOLDS) + 1)
_MAP_BINS = 24
_PRIOR = np.float32(0.25)
_BIT_POSITIONS = np.arange(8, dtype=np.uint8)
_BYTE_VALUES = np.arange(256)[:, None]
# Lookup tables by byte value: its bits, and the map's bin offset for the prefix before each bit.
_BITS_BY_BYTE = (_BYTE_VALUES >> 7 - _BIT_POSITIONS & 1).astype(np.float32)
_BIN_OFFSETS_BY_BYTE = ((_BYTE_VALUES | 256) >> 8 - _BIT_POSITIONS) * _MAP_BINS
CONTEXT_MASKS = np.array(
    [(256**order - 1) << 8 * (7 - order) for order in range(_NUM_ORDERS)], "u8"
)


class ByteWindows:
    """Sliding windows over lowercased texts: each byte or end marker, with five context bytes."""

    def __init__(self, texts: pa.Array) -> None:
        data, offsets = get_bytes_and_offsets(pc.ascii_lower(texts))
        stream = np.insert(data, np.concatenate([[0] * 7, offsets[1:]]), _END_OF_TEXT)
        self._all = sliding_uint64_view(stream)
        self.offsets = offsets + np.arange(len(offsets))

    def __len__(self) -> int:
        return len(self._all)

    def between(self, start: int, end: int) -> np.ndarray:
        windows = self._all[start:end] & np.uint64(2**64 - 2**_FREE_BITS)
        # Bytes before a text's start belong to another text, so replace them with end markers.
        for position in range(_NUM_ORDERS - 1):
            indices = (self.offsets[:-1] + position)[
                np.diff(self.offsets) > position
            ] - start
            indices = indices[(indices >= 0) & (indices < len(windows))]
            windows[indices] |= np.uint64(2 ** (56 - 8 * position) - 2**_FREE_BITS)
        return windows


def iter_distinct_windows(
    texts: pa.Array, block_size: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield chunks of sorted distinct windows, their counts, and each occurrence's text index.

    Supports at most 65,536 texts, because text indices are packed into the free bits for sorting.
    """
    stream = ByteWindows(texts)
    text_ids = np.arange(len(texts), dtype=np.uint16)
    for start in range(0, len(stream), block_size):
        windows = stream.between(start, start + block_size)
        packed_ids = windows.view(np.uint16)[::4]
        packed_ids[:] = np.repeat(
            text_ids, np.diff(stream.offsets.clip(start, start + block_size))
        )
        windows.sort()
        for pos in range(0, len(windows), 1 << 18):
            chunk = windows[pos : pos + (1 << 18)] >> _FREE_BITS
            runs = run_offsets(chunk)
            yield chunk[runs[:-1]] << _FREE_BITS, np.diff(runs), packed_ids[
                pos : pos + len(chunk)
            ]


class OrderCounts:
    """A growable table of next-byte counts for each context of one order.

    A key is the full context followed by the byte, so contexts never collide. In key order, bytes
    that share a bit prefix are contiguous, so cumulative sums give their total count.
    """

    def __init__(self, order: int) -> None:
        self._mask = CONTEXT_MASKS[order]
        self._keys = np.zeros(0, np.uint64)
        self._totals = np.zeros(1, np.int64)
        self._index: _SuccessorIndex | None = None

    def __len__(self) -> int:
        return len(self._keys)

    def add(self, windows: np.ndarray, counts: np.ndarray) -> None:
        self._index = None
        keys, runs = self._key_runs(windows)
        keys = np.concatenate([self._keys, keys])
        counts = np.add.reduceat(counts, runs[:-1])
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        runs = run_offsets(keys)
        self._keys = keys[runs[:-1]]
        self._totals = lengths_to_offsets(
            np.concatenate([np.diff(self._totals), counts])[order]
        )[runs]

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct windows, truncated to this order's context, and their counts."""
        return self._keys & self._mask | self._keys << 56, np.diff(self._totals)

    def lookup(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return rows of per-bit zero (real) and one (imaginary) counts, and each window's row.

        Adjacent windows with the same key at this order share a row, so sorted input is fastest.
        """
        self._index = self._index or _SuccessorIndex(self._keys, self._totals)
        keys, runs = self._key_runs(windows)
        return self._index.counts(keys), owners(np.diff(runs))

    def _key_runs(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = windows & self._mask | windows >> 56
        runs = run_offsets(keys)
        return keys[runs[:-1]], runs


class _SuccessorIndex:
    """Looks up the counts for all eight bits of a byte with one binary search for its context.

    Each context has a bitmap of the high nibbles that followed it, and each of those has a bitmap
    of low nibbles. The popcount below a nibble gives its index into the cumulative sums.
    """

    def __init__(self, keys: np.ndarray, totals: np.ndarray) -> None:
        # Append a maximum-value sentinel key to keep every search in bounds.
        keys = np.append(keys, ~np.uint64(0))
        totals = np.append(totals, totals[-1])
        self._halves = []
        for shift in (0, 4):
            flags = 1 << (keys.astype(np.uint16) & 15)
            keys = keys >> 4
            runs = run_offsets(keys)
            self._halves.insert(
                0, (shift, np.bitwise_or.reduceat(flags, runs[:-1]), runs, totals)
            )
            keys, totals = keys[runs[:-1]], totals[runs]
        self._contexts = keys

    def counts(self, keys: np.ndarray) -> np.ndarray:
        counts = np.empty((8, len(keys)), np.complex64)
        idx = np.searchsorted(self._contexts, keys >> 8)
        is_known = self._contexts[idx] == keys >> 8
        for shift, masks, starts, totals in self._halves:
            nibble = keys.astype(np.uint16) >> shift & 15
            mask, start = masks[idx] * is_known, starts[idx]
            low = totals[start]
            high = totals[start + np.bitwise_count(mask)]
            for bits_left in (3, 2, 1, 0):
                pivot = (nibble >> bits_left | 1) << bits_left
                bit = 7 - shift - bits_left
                middle = totals[start + np.bitwise_count(mask & (1 << pivot) - 1)]
                counts.real[bit], counts.imag[bit] = middle - low, high - middle
                is_one = nibble >= pivot
                low = np.where(is_one, middle, low)
                high = np.where(is_one, high, middle)
            idx = start + np.bitwise_count(mask & (1 << nibble) - 1)
            is_known = mask >> nibble & 1
        return counts.T


class ContextMixer:
    """A context-mixing model with per-order ``counts``. Weights are merged by adding ``sums``.

    There is no hard capacity, but ``is_full`` signals a flush at ``2**table_bits`` stored windows.
    """

    def __init__(self, table_bits: int) -> None:
        self._table_bits = table_bits
        self._mixer = _MixerWeights(_NUM_ORDERS, _NUM_GATES, start=0.25, rate=0.08)
        self._map = _MixerWeights(1, 256 * _MAP_BINS, start=0.0, rate=0.03)
        self.counts = [OrderCounts(order) for order in range(_NUM_ORDERS)]

    @property
    def is_full(self) -> bool:
        return len(self.counts[-1]) >= 1 << self._table_bits

    def hand_over(self) -> tuple[np.ndarray, np.ndarray]:
        """Flush and return the distinct windows and counts, from which all orders can be rebuilt."""
        top_order, self.counts = self.counts[-1], [
            OrderCounts(order) for order in range(_NUM_ORDERS)
        ]
        return top_order.windows()

    def learn(self, windows: np.ndarray) -> None:
        windows.sort()
        runs = run_offsets(windows)
        distinct = windows[runs[:-1]]
        counts = np.diff(runs)
        sample_weights = (counts / counts.mean()).astype(np.float32)
        for batch, inputs, gates, targets in _iter_batches(distinct, self.counts):
            mixed, bins, refined = self._predict(inputs, gates, targets)
            bits = _BITS_BY_BYTE.take(targets, axis=0)
            bit_weights = sample_weights[batch, None].repeat(8, axis=1)
            self._mixer.step(gates, inputs, mixed, bits, bit_weights)
            self._map.step(bins, np.ones(1, np.float32), refined, bits, bit_weights)
        for table in self.counts:
            table.add(distinct, counts)

    def bits(self, texts: pa.Array, block_size: int) -> np.ndarray:
        """Return code lengths, end marker included, for up to 65,536 texts without training."""
        totals = np.zeros(len(texts))
        for windows, counts, text_ids in iter_distinct_windows(texts, block_size):
            costs = np.repeat(self.costs(windows, self.counts), counts)
            totals += np.bincount(text_ids, costs, len(texts))
        return totals

    def costs(self, windows: np.ndarray, count_tables: list[OrderCounts]) -> np.ndarray:
        """Return each target byte's code length under the current weights and the given counts."""
        costs = np.empty(len(windows))
        sort_order = np.argsort(windows)
        for batch, inputs, gates, targets in _iter_batches(
            windows[sort_order], count_tables
        ):
            refined = self._predict(inputs, gates, targets)[-1].clip(-30, 30)
            log_loss = np.log1p(
                np.exp(np.where(_BITS_BY_BYTE.take(targets, axis=0), -refined, refined))
            )
            costs[sort_order[batch]] = log_loss.sum(axis=1, dtype=np.float64)
        return costs / np.log(2)

    def sums(self) -> np.ndarray:
        return np.concatenate([self._mixer.sums().ravel(), self._map.sums().ravel()])

    def set_sums(self, sums: np.ndarray) -> None:
        mixer_sums, map_sums = np.split(sums, [(_NUM_ORDERS + 1) * _NUM_GATES])
        self._mixer.set_sums(mixer_sums)
        self._map.set_sums(map_sums)

    def _predict(
        self, inputs: np.ndarray, gates: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        mixed = (self._mixer.values.take(gates, axis=1, mode="wrap") * inputs).sum(
            axis=0
        )
        bins = _BIN_OFFSETS_BY_BYTE.take(targets, axis=0)
        bins += (mixed + _MAP_BINS / 2).clip(0, _MAP_BINS - 1).astype(np.int64)
        return mixed, bins, mixed + self._map.values[0].take(bins)


def _iter_batches(
    windows: np.ndarray, count_tables: list[OrderCounts]
) -> Iterator[tuple]:
    """Split sorted windows round-robin into batches, sharing one lookup across several batches.

    Yields each batch's slice, logits (by order, window and bit), gates and target bytes.
    """
    num_batches = -(-len(windows) // _BATCH_WINDOWS)
    for first in range(0, num_batches, _BATCHES_PER_LOOKUP):
        batch_ids = range(first, min(first + _BATCHES_PER_LOOKUP, num_batches))
        indices = np.add.outer(
            np.arange(0, len(windows), num_batches), batch_ids
        ).ravel()
        queries = windows[indices[indices < len(windows)]]
        features = [
            _counts_to_features(*table.lookup(queries)) for table in count_tables
        ]
        for batch_id in batch_ids:
            batch = slice(batch_id - first, None, len(batch_ids))
            targets = (queries[batch] >> 56).astype(np.int64)
            inputs = np.stack(
                [logits.take(rows[batch], axis=0) for logits, _, rows in features]
            )
            levels = (
                confidence.take(rows[batch], axis=0)
                for _, confidence, rows in features[-_GATED_ORDERS:]
            )
            yield slice(batch_id, None, num_batches), inputs, (
                8 * sum(levels) + _BIT_POSITIONS
            ).astype(np.int64), targets


def _counts_to_features(counts: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, ...]:
    """Convert a lookup's counts to logits and confidence levels, passing ``rows`` through."""
    logits = np.empty(counts.shape, np.float32)
    confidence = np.empty(counts.shape, np.uint8)
    for start in range(0, len(counts), _CACHED_ROWS):
        chunk = slice(start, start + _CACHED_ROWS)
        zeros = counts.real[chunk].T.copy()
        ones = counts.imag[chunk].T.copy()
        logits[chunk] = np.log((ones + _PRIOR) / (zeros + _PRIOR)).T
        totals = zeros + ones
        confidence[chunk] = sum(
            (totals > threshold).view(np.uint8) for threshold in _CONFIDENCE_THRESHOLDS
        ).T
    return logits, confidence, rows


class _MixerWeights:
    """Logistic weight sets trained with AdaGrad, with a usage count per set."""

    def __init__(
        self, num_inputs: int, num_sets: int, start: float, rate: float
    ) -> None:
        self.values = np.full((num_inputs, num_sets), start, np.float32)
        self._squares = np.ones((num_inputs, num_sets))
        self._use = np.zeros(num_sets)
        self._rate = rate

    def step(self, set_ids, inputs, logits, bits, sample_weights) -> None:
        errors = (
            0.5 + 0.5 * np.tanh(0.5 * logits) - bits.astype(np.float32)
        ) * sample_weights
        set_ids, num_sets = set_ids.ravel(), len(self._use)
        gradient = np.stack(
            [np.bincount(set_ids, (errors * x).ravel(), num_sets) for x in inputs]
        )
        self._squares += gradient**2
        self.values -= self._rate * gradient / np.sqrt(self._squares)
        self._use += np.bincount(set_ids, minlength=num_sets)

    def sums(self) -> np.ndarray:
        return np.vstack([self.values * self._use, self._use])

    def set_sums(self, sums: np.ndarray) -> None:
        *weighted, self._use = sums.reshape(len(self.values) + 1, -1).astype(np.float64)
        np.divide(weighted, self._use, out=self.values, where=self._use > 0)
