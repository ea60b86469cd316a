"""Search text for known word sequences within an edit distance, using CGK embedding and LSH.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence. Each
step emits the current symbol, and a hash of the step and symbol decides whether to advance. Walks
over sequences a few edits apart resynchronize, so their outputs are close in Hamming distance, and
sampling a few output positions gives a locality-sensitive key.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from casemart.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    owners,
    run_offsets,
    concat_ranges,
)
from casemart.llm.corpus import TokenizedWords

# Longer items are indexed in parts. At least one part of a near match stays within the edit ratio.
_PART_WORDS = 64
_WALKS_PER_ROUND = 8
_KEYS_PER_WALK = 8
_PLACES_PER_KEY = 4
_TRIALS = 200
_BATCH_WINDOWS = 128
# Characters tokenized individually: scripts written without spaces, and non-ASCII spaces.
_SINGLE_CHAR_TOKEN_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\x{A0}\x{2000}-\x{200A}\x{202F}\x{3000}]"
)


@dataclass(frozen=True)
class EditMatchConfig:
    """Fuzzy match settings. The maximum edit distance is ``edit_share`` of an item's word count.

    Items shorter than ``min_words`` must match exactly. ``recall`` is the probability of finding a
    match at the maximum edit distance; exact matches are always found.
    """

    edit_share: float = 0.2
    recall: float = 0.97
    min_words: int = 5

    def __post_init__(self) -> None:
        if not (
            0 <= self.edit_share <= 0.25 and 0 < self.recall < 1 and self.min_words >= 2
        ):
            raise ValueError(
                "Need an edit share up to 0.25, a recall below 1 and two words or more"
            )

    def edits(self, num_words: int | np.ndarray):
        return np.floor(num_words * self.edit_share + 1e-9).astype(np.int64)


class CgkHasher:
    """Hashes fixed-width windows with CGK random walks, sampling several LSH keys per walk."""

    def __init__(self, width: int, walk_ids: range) -> None:
        seeds = np.array(walk_ids)[:, None] << 32 | width << 16
        # A walk advances with probability 1/2, so it needs about 2 * width steps to reach the end.
        self._coins = mix64(seeds + np.arange(2 * width)).T[:, :, None] | np.uint64(1)
        self._salts = mix64(
            ~(seeds + np.arange(_KEYS_PER_WALK * _PLACES_PER_KEY))
        ) | np.uint64(1)
        self._places = ((self._salts >> 32) % (2 * width)).astype(np.int64)

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Return embeddings indexed by step, walk and window, zero-padded past the window's end."""
        padded = np.pad(windows, ((0, 0), (0, windows.shape[1])))
        positions = np.tile(
            np.arange(len(padded)) * padded.shape[1], (self._coins.shape[1], 1)
        )
        output = np.empty((len(self._coins), *positions.shape), np.uint64)
        for multipliers, symbols in zip(self._coins, output):
            padded.take(positions, out=symbols, mode="clip")
            positions += (symbols * multipliers >> 63).view(np.int64)
        return output

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return the LSH keys, indexed by sample and window."""
        sampled = self.embed(windows)[
            self._places, np.arange(len(self._places))[:, None]
        ]
        sampled *= self._salts[:, :, None]
        return sampled.reshape(-1, _PLACES_PER_KEY, len(windows)).sum(axis=1)


def estimate_num_walks(width: int, num_edits: int, recall: float) -> int:
    """Estimate the walks needed to reach ``recall`` by simulating edits on random windows."""
    rng = np.random.default_rng(width)
    original = rng.integers(1, 2**63, (_TRIALS, width + num_edits), np.uint64)
    edited = []
    for words in original.tolist():
        for pos in sorted(rng.choice(width, num_edits, replace=False), reverse=True):
            num_deleted, num_inserted = ((1, 0), (0, 1), (1, 1))[rng.integers(3)]
            words[pos : pos + num_deleted] = rng.integers(
                1, 2**63, num_inserted
            ).tolist()
        edited.append(words[:width])
    original = original[:, :width]
    edited = np.array(edited, np.uint64)
    num_walks = 0
    while len(original) > (1 - recall) * _TRIALS:
        hasher = CgkHasher(
            width, range(num_walks, num_walks := num_walks + _WALKS_PER_ROUND)
        )
        missed = (hasher.keys(original) != hasher.keys(edited)).all(axis=0)
        original = original[missed]
        edited = edited[missed]
    return num_walks


class ItemIndex:
    """A search index over items. Word comparison ignores case, accents and punctuation."""

    def __init__(self, texts: pa.Array, match: EditMatchConfig) -> None:
        self._match = match
        self._words, self._offsets = _hash_words(texts)
        self.lengths = np.diff(self._offsets)
        num_parts = -(-self.lengths // _PART_WORDS) * (self.lengths >= match.min_words)
        item_idx = owners(num_parts)
        part_idx = concat_ranges(0, num_parts)
        start, end = (
            self.lengths[item_idx] * (part_idx + n) // num_parts[item_idx]
            for n in (0, 1)
        )
        # Round widths down to three significant bits so that similar-sized parts share a table.
        shift = np.maximum(np.frexp(end - start)[1] - 3, 0)
        widths = (end - start) >> shift << shift

        self._pair_bits = min(len(self._words).bit_length() + 6, 23)
        self._tables_of_pair = np.zeros(1 << self._pair_bits, np.uint32)
        self._tables = []
        bigram_slots = self._pair_slots(self._words)
        for bit, width in enumerate(np.unique(widths).tolist()):
            selected = widths == width
            part_offsets = self._offsets[item_idx[selected]] + start[selected]
            sizes = (end - start)[selected]
            self._tables_of_pair[
                bigram_slots[concat_ranges(part_offsets, sizes - 1)]
            ] |= (1 << bit)
            windows = self._words[part_offsets[:, None] + np.arange(width)]
            max_edits = int(match.edits(sizes.max()))
            self._tables.append(
                _LshTable(
                    windows,
                    item_idx[selected],
                    start[selected],
                    max_edits,
                    match.recall,
                )
            )

        self._exact_tables = []
        for width in np.unique(
            self.lengths[(num_parts == 0) & (self.lengths > 0)]
        ).tolist():
            selected = np.flatnonzero(self.lengths == width)
            windows = self._words[self._offsets[selected, None] + np.arange(width)]
            self._exact_tables.append(_ExactMatchTable(windows, selected))

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, int]]:
        """Yield the text index, item index and minimum edit distance of each matching pair."""
        words, offsets = _hash_words(texts)
        flags = self._tables_of_pair[self._pair_slots(words)]
        bigram_hits = np.flatnonzero(flags)
        flags = flags[bigram_hits]
        candidates = [np.zeros((3, 0), np.int64)]
        for bit, table in enumerate(self._tables):
            candidates += table.candidates(
                words, offsets, bigram_hits[flags & 1 << bit > 0]
            )
        candidates += [table.matches(words, offsets) for table in self._exact_tables]
        candidates = np.concatenate(candidates, axis=1)
        text_indices, item_indices, starts = candidates[:, np.lexsort(candidates[::-1])]
        bounds = run_offsets(text_indices, item_indices)
        for first, end in zip(bounds, bounds[1:]):
            text_idx = text_indices[first]
            item_idx = item_indices[first]
            pattern = self._words[self._offsets[item_idx] : self._offsets[item_idx + 1]]
            max_edits = self._match.edits(len(pattern))
            passages = _iter_candidate_passages(
                starts[first:end],
                len(pattern),
                max_edits,
                *offsets[text_idx : text_idx + 2],
            )
            edits = min(
                least_edits(pattern.tolist(), words[a:b].tolist()) for a, b in passages
            )
            if edits <= max_edits:
                yield text_idx, item_idx, edits

    def _pair_slots(self, words: np.ndarray) -> np.ndarray:
        return (words[:-1] * GOLDEN_RATIO_64 + words[1:] >> 64 - self._pair_bits).view(
            np.int64
        )


class _ExactMatchTable:
    """Equal-length items too short for fuzzy matching, keyed by a hash of all their words."""

    def __init__(self, windows: np.ndarray, item_indices: np.ndarray) -> None:
        self._width = windows.shape[1]
        keys = self._keys_at(windows.ravel())[:: self._width]
        order = np.argsort(keys)
        self._keys = keys[order]
        self._items = item_indices[order]

    def matches(self, words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the text index, item index and first match position of each matching pair."""
        keys = self._keys_at(words)
        low = np.searchsorted(self._keys, keys)
        starts = np.flatnonzero(self._keys.take(low, mode="clip") == keys)
        text_idx = np.searchsorted(offsets, starts, side="right") - 1
        in_bounds = starts + self._width <= offsets[text_idx + 1]
        starts = starts[in_bounds]
        text_idx = text_idx[in_bounds]
        first_hits = np.unique(
            text_idx * len(self._keys) + low[starts], return_index=True
        )[1]
        starts = starts[first_hits]
        text_idx = text_idx[first_hits]
        sizes = np.searchsorted(self._keys, keys[starts], side="right") - low[starts]
        hit_idx = owners(sizes)
        return np.stack(
            [
                text_idx[hit_idx],
                self._items[concat_ranges(low[starts], sizes)],
                starts[hit_idx],
            ]
        )

    def _keys_at(self, words: np.ndarray) -> np.ndarray:
        keys = words
        for offset in range(1, self._width):
            keys = keys[:-1] * GOLDEN_RATIO_64 + words[offset:]
        return keys


class _LshTable:
    """An LSH index over item parts with the same window width."""

    def __init__(
        self, windows, item_indices, starts, max_edits: int, recall: float
    ) -> None:
        self._width = windows.shape[1]
        self._items = item_indices
        self._starts = starts
        self._least_pairs = self._width - 1 - 2 * max_edits
        self._hasher = CgkHasher(
            self._width, range(estimate_num_walks(self._width, max_edits, recall))
        )
        batches = np.split(windows, range(_BATCH_WINDOWS, len(windows), _BATCH_WINDOWS))
        keys = np.concatenate([self._hasher.keys(batch) for batch in batches], axis=1)
        order = np.argsort(keys, axis=None)
        self._keys = keys.ravel()[order]
        self._parts = (order % len(windows)).astype(np.int32)

    def candidates(self, words, offsets, bigram_hits) -> Iterator[np.ndarray]:
        """Yield the text index, item index and estimated item start for each LSH collision."""
        starts = self._possible_starts(bigram_hits)
        text_idx = np.searchsorted(offsets, starts, side="right") - 1
        ends = np.minimum(starts + self._width, offsets[text_idx + 1])
        hit_counts = np.searchsorted(bigram_hits, ends - 1) - np.searchsorted(
            bigram_hits, starts
        )
        starts, ends, text_idx = (
            values[hit_counts >= self._least_pairs]
            for values in (starts, ends, text_idx)
        )
        for batch_start in range(0, len(starts), _BATCH_WINDOWS):
            batch = slice(batch_start, batch_start + _BATCH_WINDOWS)
            positions = starts[batch, None] + np.arange(self._width)
            windows = np.where(
                positions < ends[batch, None], words.take(positions, mode="clip"), 0
            )
            keys = self._hasher.keys(windows).ravel()
            low = np.searchsorted(self._keys, keys)
            hits = np.flatnonzero(self._keys.take(low, mode="clip") == keys)
            sizes = np.searchsorted(self._keys, keys[hits], side="right") - low[hits]
            window_idx = batch_start + np.repeat(hits % len(windows), sizes)
            pair_ids = np.unique(
                window_idx * len(self._items)
                + self._parts[concat_ranges(low[hits], sizes)]
            )
            window_idx, part_idx = np.divmod(pair_ids, len(self._items))
            yield np.stack(
                [
                    text_idx[window_idx],
                    self._items[part_idx],
                    starts[window_idx] - self._starts[part_idx],
                ]
            )

    def _possible_starts(self, bigram_hits: np.ndarray) -> np.ndarray:
        """Prefilter window starts by bigram count. Lossless: an edit breaks at most two bigrams."""
        last_hits = bigram_hits[self._least_pairs - 1 :]
        min_starts = np.maximum(last_hits - (self._width - 2), 0)
        counts = bigram_hits[: len(last_hits)] - min_starts + 1
        return np.unique(concat_ranges(min_starts[counts > 0], counts[counts > 0]))


def least_edits(pattern: list, text: list) -> int:
    """Return the minimum edit distance from a pattern to any substring of a text (Myers, 1999)."""
    match_masks: dict = {}
    for position, word in enumerate(pattern):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    vert_pos, vert_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for word in text:
        match_or_neg = match_masks.get(word, 0) | vert_neg
        diag_zero = ((match_or_neg & vert_pos) + vert_pos ^ vert_pos) | match_or_neg
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        if horiz_pos & high_bit:
            distance += 1
        elif horiz_neg & high_bit:
            distance -= 1
            min_distance = min(min_distance, distance)
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        vert_pos = (horiz_neg << 1 | ~(horiz_pos << 1 | diag_zero)) & full_mask
    return min_distance


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = TokenizedWords(
        pc.replace_substring_regex(texts, _SINGLE_CHAR_TOKEN_PATTERN, r" \0 ")
    )
    words.keep_letters_and_digits()
    return words.hashes(), words.offsets


def _iter_candidate_passages(
    starts: np.ndarray, length: int, max_edits: int, text_start: int, text_end: int
) -> Iterator[tuple]:
    """Yield the text spans that cover any match near the sorted candidate ``starts``."""
    margin = min(length, _PART_WORDS) // 2 + max_edits
    for cluster in np.split(starts, np.flatnonzero(np.diff(starts) > length) + 1):
        yield max(cluster[0] - margin, text_start), min(
            cluster[-1] + length + margin, text_end
        )
