"""Tokenize large corpora, using a per-task cache to avoid re-tokenizing repeated words."""

import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from casemart.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    slices,
)
from casemart.llm.corpus import Batches, split_batches, release_freed_memory

_BLOCK_BYTES = 8 << 20
# Splitting uses about ten times the text's size in memory, so each block is processed in parts.
_PART_BYTES = 1 << 18
_MEMORY_WORDS = 400_000
_CACHE_BYTES = 16 << 20
_CALL_BYTES = 8192
# Latin, Greek and Cyrillic are below this code point. Their letters never combine with each other.
_ALPHABETS_END = 0x530
# No piece can contain this separator, because texts are split at the spaces inside it.
_SEPARATOR = "<| next piece |>"
_PROBE_TEXT = "So, It's  1,024 °C.\nÉté \n  \u0301é İΣ \t漢字 ?! <|endoftext|> x "

# Lookup table of UTF-8 leading bytes that can never start a whitespace character.
_IS_WORD_START = np.zeros(256, bool)
_IS_WORD_START[0x21:0x7F] = _IS_WORD_START[0xC3:0xE1] = _IS_WORD_START[0xE4:] = True
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


def load_tokenizer(name: str, directory: str | None = None) -> Tokenizer:
    """Load a tokenizer file from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Tokenizer.from_file(
        os.path.join(directory or os.environ["TOKENIZER_DIR"], name)
    )


class DocumentEncoder:
    """Encodes each text to the same token ids as the tokenizer, followed by ``end_id``.

    Texts are split into pieces at word boundaries, and each piece's token ids are cached. The
    tokenizer must never merge across these boundaries; it is rejected if it does on a probe text.
    """

    def __init__(self, tokenizer: Tokenizer, end_id: int) -> None:
        self.end_id = end_id
        self.vocabulary_size = max(tokenizer.get_vocab_size(), end_id + 1)
        self.dtype = np.dtype("<u2" if self.vocabulary_size <= 1 << 16 else "<u4")
        self._definition = tokenizer.to_str()
        _, ids, _ = next(self.encode([pa.record_batch({"text": [_PROBE_TEXT]})]))
        if (
            ids[:-1].tolist()
            != tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        ):
            raise ValueError(
                "This tokenizer gives other ids when a text is cut between words"
            )

    def encode(
        self, batches: Batches
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield batches of input rows, each with its flat token ids and per-text token offsets."""
        tokenizer = None
        # The empty piece is the end-of-text sentinel.
        cached_words = pa.array([b""])
        cached_ids = pa.array([np.array(self.end_id, self.dtype).tobytes()])
        for block in split_batches(batches, _BLOCK_BYTES):
            tokenizer = tokenizer or _PieceTokenizer(self._definition, self.dtype)
            release_freed_memory()
            parts = list(split_batches([block], _PART_BYTES))
            words, encoded_parts = _dictionary_encode_pieces(parts)
            cache_idx, new_words = _lookup_word_indices(cached_words, words)
            cached_words = pa.concat_arrays([cached_words, new_words])
            cached_ids = pa.concat_arrays([cached_ids, tokenizer.encode(new_words)])
            word_token_ids = cached_ids.take(cache_idx)
            for part, (word_idx, text_offsets) in zip(parts, encoded_parts):
                data, offsets = get_bytes_and_offsets(word_token_ids.take(word_idx))
                yield part, data.view(self.dtype), offsets[
                    text_offsets
                ] // self.dtype.itemsize
            # Frequent words tend to appear early, so evict the newest cache entries first.
            cache_size = min(
                _MEMORY_WORDS,
                np.searchsorted(get_bytes_and_offsets(cached_words)[1], _CACHE_BYTES)
                - 1,
            )
            cached_words = cached_words[:cache_size]
            cached_ids = cached_ids[:cache_size]
        del tokenizer, cached_words, cached_ids
        release_freed_memory()


class _PieceTokenizer:
    """Tokenizes pieces of text independently, with low overhead per piece.

    A plain word is a single pre-token, so it takes a fast path directly to the tokenizer's model,
    using a character map built by probing the normalizer and pre-tokenizer. Other pieces go through
    the full tokenizer pipeline.
    """

    def __init__(self, tokenizer_json: str, dtype: np.dtype) -> None:
        # Disable parallelism because Spark has already allocated the other cores to other tasks.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._dtype = dtype
        self._spelling = {}
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if self._pre_tokens("a") == ["a"] and not any(
            t.content.strip().isalpha() for t in added_tokens
        ):
            for letter in filter(str.isalpha, map(chr, range(_ALPHABETS_END))):
                if len(pre_tokens := self._pre_tokens(f"a{letter}a")) == 1:
                    self._spelling[ord(letter)] = pre_tokens[0][1:-1]
        letters = "".join(map(chr, self._spelling))
        self._plain_word = f"^ ?[{letters}]+$" if letters else "^$"
        self._spelling[ord(" ")] = "".join(self._pre_tokens(" a"))[:-1]
        self._tokenizer.add_special_tokens([_SEPARATOR])

    def encode(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of each piece as a binary value."""
        pieces = pieces.cast(pa.string())
        is_plain = pc.match_substring_regex(pieces, self._plain_word)
        encoded = [
            self._in_full(pieces.filter(pc.invert(is_plain))),
            self._words(pieces.filter(is_plain)),
        ]
        return pa.concat_arrays(encoded).take(
            pc.sort_indices(pc.sort_indices(is_plain))
        )

    def _pre_tokens(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [word for word, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    def _words(self, words: pa.Array) -> pa.Array:
        tokenize = self._tokenizer.model.tokenize
        ids = array("I")
        offsets = array("q", [0])
        for joined in _join_pieces(words, "\n"):
            for word in joined.translate(self._spelling).split("\n"):
                ids.fromlist([token.id for token in tokenize(word)])
                offsets.append(len(ids))
        return to_binary_array(np.array(ids, self._dtype), np.array(offsets))

    def _in_full(self, pieces: pa.Array) -> pa.Array:
        id_buffer = array("I")
        for joined in _join_pieces(pieces, _SEPARATOR):
            [encoding] = self._tokenizer.encode_batch_fast(
                [joined + _SEPARATOR], add_special_tokens=False
            )
            id_buffer.fromlist(encoding.ids)
        ids = np.array(id_buffer)
        separator_idx = np.flatnonzero(ids == self._tokenizer.token_to_id(_SEPARATOR))
        lengths = np.diff(separator_idx, prepend=-1) - 1
        return to_binary_array(
            np.delete(ids, separator_idx).astype(self._dtype),
            lengths_to_offsets(lengths),
        )


def _join_pieces(pieces: pa.Array, separator: str) -> Iterator[str]:
    for start, end in slices(np.diff(get_bytes_and_offsets(pieces)[1]), _CALL_BYTES):
        yield separator.join(pieces[start:end].to_numpy(zero_copy_only=False))


def _lookup_word_indices(
    known: pa.Array, words: pa.Array
) -> tuple[np.ndarray, pa.Array]:
    """Return each word's cache index and the words missing from ``known``.

    Indices assume the missing words are then appended to ``known``. The hash table is built on
    ``words`` because it is the smaller side.
    """
    matches = pc.index_in(known, words).fill_null(-1).to_numpy()
    cache_idx = np.full(len(words), -1)
    cache_idx[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
    cache_misses = np.flatnonzero(cache_idx < 0)
    cache_idx[cache_misses] = len(known) + np.arange(len(cache_misses))
    return cache_idx, words.take(cache_misses)


def _dictionary_encode_pieces(
    parts: list[pa.RecordBatch],
) -> tuple[pa.Array, list[tuple]]:
    """Return the distinct pieces, plus the dictionary indices and text offsets for each part."""
    pieces, text_offsets = zip(*(_split_into_pieces(part["text"]) for part in parts))
    encoded_chunks = pa.chunked_array(pieces).dictionary_encode().chunks
    indices = (chunk.indices for chunk in encoded_chunks)
    return encoded_chunks[-1].dictionary, list(zip(indices, text_offsets, strict=True))


def _split_into_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at word boundaries and return the pieces and each text's offset into them.

    Splits occur before a word's leading space, between an ASCII letter and a comma or period, and
    after a newline with no adjacent whitespace. An empty piece is appended after each text.
    """
    data, offsets = get_bytes_and_offsets(texts)
    is_start = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_start[spaces] = _IS_WORD_START[data[spaces + 1]]
    punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    is_start[punctuation] = _IS_LETTER[data[punctuation - 1]]
    line_starts = np.flatnonzero(data[1:-1] == ord("\n")) + 2
    is_start[line_starts] |= (
        _IS_WORD_START[data[line_starts - 2]] & _IS_WORD_START[data[line_starts]]
    )
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    first_piece_idx = np.searchsorted(starts, offsets)
    pieces = to_binary_array(data, np.insert(starts, first_piece_idx[1:], offsets[1:]))
    return pieces, first_piece_idx + np.arange(len(offsets))
