"""Vectorized word tokenization into flat arrays, so that Python code only iterates over distinct words."""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from fitloom.operators.hashing import splitmix64

ALL_BYTES = bytes(range(256))
LOWER_CASE = ALL_BYTES.lower()
WHITE_SPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = re.sub(rb"[0-9A-Za-z\x80-\xff]", b"", ALL_BYTES)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedBatch:
    """A batch of texts split into words on ASCII ``separators`` and normalized with a byte ``translation_table``.

    Words are indexed across the whole batch: text ``i`` has words ``offsets[i]:offsets[i + 1]``.
    Word ``j`` is ``raw[starts[j]:ends[j]]``, and its normalized form is ``vocabulary[codes[j]]``.
    """

    def __init__(
        self,
        texts: pa.Array,
        separators: bytes = WHITE_SPACE,
        translation_table: bytes = ALL_BYTES,
    ) -> None:
        self.raw, self.text_offsets = get_utf8_bytes(texts)
        is_word_byte = np.frombuffer(
            self.raw.translate(bytes(byte not in separators for byte in ALL_BYTES)),
            bool,
        )
        is_boundary = np.zeros(len(is_word_byte) + 1, bool)
        is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
        is_boundary[self.text_offsets] = True
        self.starts = np.flatnonzero(is_boundary[:-1] & is_word_byte)
        self.ends = np.flatnonzero(is_boundary[1:] & is_word_byte) + 1
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)
        normalized_words = build_string_array(
            self.raw.translate(translation_table, separators),
            lengths_to_offsets(self.ends - self.starts),
        )
        encoded = normalized_words.dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        vocabulary_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary_bytes),
            np.uint64,
            len(vocabulary_bytes),
        )[self.codes]

    def places_in(self, lookup_words: pa.Array) -> np.ndarray:
        """Return each word's index in ``lookup_words``, or -1 if it is not found."""
        return (
            pc.index_in(self.vocabulary, lookup_words)
            .fill_null(-1)
            .to_numpy()[self.codes]
        )

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` consecutive words within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def characters_before(
        self, byte_offsets: np.ndarray, texts: np.ndarray | int
    ) -> np.ndarray:
        """Convert byte offsets in ``raw`` to code point offsets within the texts at indices ``texts``."""
        text_starts = self.text_offsets[texts]
        continuation_offsets = self._trailing_bytes
        return (
            byte_offsets
            - np.searchsorted(continuation_offsets, byte_offsets)
            - text_starts
            + np.searchsorted(continuation_offsets, text_starts)
        )

    def character_span(self, start: int, end: int) -> tuple[int, int]:
        """Return the code point span of words ``start:end`` within their text."""
        byte_span = np.array([self.starts[start], self.ends[end - 1]])
        return tuple(self.characters_before(byte_span, self.owners[start]).tolist())

    @cached_property
    def _trailing_bytes(self) -> np.ndarray:
        return np.flatnonzero(np.frombuffer(self.raw, np.uint8) >> 6 == 0b10)


def get_utf8_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array that has no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return data_buffer[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def get_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and value offsets of a string array that has no nulls."""
    code_points = np.frombuffer(
        get_utf8_bytes(texts)[0].decode().encode("utf-32-le"), "<u4"
    )
    return code_points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def build_string_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow string array from UTF-8 ``data`` and value ``offsets``."""
    return pa.Array.from_buffers(
        pa.large_string(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``lengths``: each item's start offset, followed by the total length."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def compute_rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a combined hash for each sliding window of ``width`` hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:n_windows].copy()
    for shift in range(1, width):
        combined *= _HASH_MULTIPLIER
        combined += hashes[shift : shift + n_windows]
    return splitmix64(combined)


def replace_spans(text: str, replacements: Iterable[tuple[int, int, str]]) -> str:
    """Apply each ``(start, end, replacement)`` to ``text``.

    Overlapping spans are merged and use the replacement of the earliest span.
    """
    parts, cursor = [], 0
    for start, end, replacement in sorted(replacements):
        if start >= cursor:
            parts += text[cursor:start], replacement
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
