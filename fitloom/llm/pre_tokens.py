"""Pre-tokenization for a byte-level tokenizer, using vectorized comparisons of adjacent characters.

A pre-token is a special token, an English contraction, or a run of letters, numbers, other symbols or whitespace.
The last whitespace character before a non-whitespace run is split off; if it is a space, it is prepended to that run.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from fitloom.llm.words import concat_ranges, build_string_array, get_utf8_bytes

# Suffixes that may follow the apostrophe in a contraction.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_UNKNOWN, _LETTER, _NUMBER, _SIGN, _WHITE = range(5)
_CHAR_CLASS_EXAMPLES = {_LETTER: "a", _NUMBER: "1", _SIGN: "!"}


def pre_tokenize(
    texts: pa.Array, special_tokens: Collection[str] = ()
) -> tuple[pa.Array, np.ndarray]:
    """Return the pre-tokens of all texts as a flat array, and each text's offset into that array."""
    raw, byte_offsets = get_utf8_bytes(texts)
    joined_text = raw.decode()
    code_points = np.frombuffer(joined_text.encode("utf-32-le"), "<u4")
    char_byte_offsets = np.append(
        np.flatnonzero(np.frombuffer(raw, np.uint8) >> 6 != 0b10), len(raw)
    )
    offsets = np.searchsorted(char_byte_offsets, byte_offsets)
    starts, ends = _find_special_token_spans(joined_text, offsets, special_tokens)

    hard_boundaries = np.zeros(len(code_points) + 1, bool)
    hard_boundaries[offsets] = hard_boundaries[starts] = hard_boundaries[ends] = True
    boundaries = _find_run_boundaries(code_points, hard_boundaries)
    _split_contractions(code_points, hard_boundaries, boundaries)
    boundaries[concat_ranges(starts + 1, ends - starts - 1)] = False
    token_offsets = np.flatnonzero(boundaries)
    return build_string_array(raw, char_byte_offsets[token_offsets]), np.searchsorted(
        token_offsets, offsets
    )


def _find_special_token_spans(
    joined_text: str, offsets: np.ndarray, special_tokens: Collection[str]
) -> np.ndarray:
    """Return the start and end offsets of special tokens, using leftmost-longest matching within each text."""
    pattern = re.compile(
        "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
    )
    text_ranges = (
        pairwise(offsets.tolist())
        if any(token in joined_text for token in special_tokens)
        else ()
    )
    spans = [
        match.span()
        for start, end in text_ranges
        for match in pattern.finditer(joined_text, start, end)
    ]
    return np.array(spans, np.int64).reshape(-1, 2).T


def _find_run_boundaries(
    code_points: np.ndarray, hard_boundaries: np.ndarray
) -> np.ndarray:
    """Return a mask of the positions between characters where a run ends. No rule crosses ``hard_boundaries``."""
    char_classes = _classify_code_points(code_points)
    boundaries = hard_boundaries.copy()
    boundaries[1:-1] |= char_classes[1:] != char_classes[:-1]
    last_whitespace = np.flatnonzero(
        (char_classes[:-1] == _WHITE)
        & (char_classes[1:] != _WHITE)
        & ~hard_boundaries[1:-1]
    )
    boundaries[last_whitespace] = True
    boundaries[last_whitespace[code_points[last_whitespace] == ord(" ")] + 1] = False
    return boundaries


def _split_contractions(
    code_points: np.ndarray, hard_boundaries: np.ndarray, boundaries: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((code_points == ord("'")) & boundaries[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for shift, letter in enumerate(suffix, start=1):
            matches = matches[~hard_boundaries[matches + shift]]
            matches = matches[code_points[matches + shift] == ord(letter)]
        boundaries[matches + 1], boundaries[matches + 1 + len(suffix)] = False, True


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Return each code point's character class.

    Uncached code points are classified by the tokenizers library, because Python may use a different Unicode version.
    """
    class_cache = _char_class_cache()
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    char_classes = class_cache[code_points]
    uncached = np.unique(code_points[char_classes == _UNKNOWN])
    for code_point in uncached.tolist():
        matching_classes = (
            char_class
            for char_class, example in _CHAR_CLASS_EXAMPLES.items()
            if len(pre_tokenizer.pre_tokenize_str(example + chr(code_point))) == 1
        )
        class_cache[code_point] = next(matching_classes, _WHITE)
    return class_cache[code_points] if len(uncached) else char_classes


@cache
def _char_class_cache() -> np.ndarray:
    return np.full(0x110000, _UNKNOWN, np.uint8)
