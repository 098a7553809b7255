"""Vectorized byte-pair encoding (BPE) of a batch of pre-tokens.

Pre-tokens are concatenated into one symbol array. In each iteration, every pre-token merges all
occurrences of its lowest-ranked pair, and those with no remaining merges are removed from the array.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from itertools import count

import numpy as np

_NO_MERGE_RANK = np.iinfo(np.int32).max
# Bytes that a byte-level vocabulary maps to their own code point. The rest map to code points from 256 up.
_PRINTABLE_BYTES = frozenset(
    [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
)


@dataclass(frozen=True)
class BytePairModel:
    """A byte-level BPE tokenizer stored as NumPy arrays.

    ``pairs`` is a sorted array of keys, each packing a merge's two token IDs, and ``ranks`` holds their ranks.
    ``merged`` maps a rank to the resulting token ID. ``joinable`` flags byte pairs that are adjacent in any token.
    """

    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    joinable: np.ndarray
    specials: tuple[str, ...]

    @staticmethod
    def from_definition(tokenizer_json: str) -> BytePairModel:
        """Build a model from the contents of a ``tokenizer.json``. Raise ``ValueError`` for unsupported tokenizers."""
        tokenizer = json.loads(tokenizer_json)
        _validate_tokenizer(tokenizer)
        vocab = tokenizer["model"]["vocab"]
        extra_code_points = count(256)
        char_to_byte = {
            chr(byte if byte in _PRINTABLE_BYTES else next(extra_code_points)): byte
            for byte in range(256)
        }
        if not char_to_byte.keys() <= vocab.keys():
            raise ValueError("the vocabulary must have a token for every byte")
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in tokenizer["model"]["merges"]
        ]
        left_ids, right_ids, merged_ids = (
            np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in merges], np.int32)
            .reshape(-1, 3)
            .T
        )

        ranks = np.arange(len(merges), dtype=np.int32)
        max_rank_by_id = np.full(max(vocab.values()) + 1, -1)
        np.maximum.at(max_rank_by_id, merged_ids, ranks)
        if (
            np.maximum(max_rank_by_id[left_ids], max_rank_by_id[right_ids]) >= ranks
        ).any():
            raise ValueError(
                "every merge must come after all merges that make its two parts"
            )
        joinable = np.zeros((256, 256), bool)
        for left, right in merges:
            joinable[char_to_byte[left[-1]], char_to_byte[right[0]]] = True
        # Append a sentinel larger than any pair key so that binary search results stay in bounds.
        pairs = np.append(_pack_pair_keys(left_ids, right_ids), np.iinfo(np.int64).max)
        ranks = np.append(ranks, np.int32(_NO_MERGE_RANK))
        sort_order = np.argsort(pairs)
        special_tokens = tuple(token["content"] for token in tokenizer["added_tokens"])
        byte_ids = np.array([vocab[char] for char in char_to_byte], np.int32)
        return BytePairModel(
            byte_ids,
            pairs[sort_order],
            ranks[sort_order],
            merged_ids,
            joinable,
            special_tokens,
        )

    def merge(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Encode the pre-tokens delimited by ``offsets``. Return the ID of the token starting at each byte, or -1."""
        symbols = self.byte_ids[data]
        positions = np.arange(len(data))
        token_ids = np.full(len(data), -1, np.int32)
        # Split wherever no token can span two adjacent bytes, which saves most iterations on very long words.
        is_last = ~self.joinable[data, np.roll(data, -1)]
        is_last[offsets[1:] - 1] = True
        ranks = np.empty(len(data), np.int32)
        stale_indices = positions
        while len(symbols):
            next_symbols = symbols.take(stale_indices + 1, mode="clip")
            ranks[stale_indices] = np.where(
                is_last[stale_indices],
                _NO_MERGE_RANK,
                self._ranks_of(symbols[stale_indices], next_symbols),
            )
            ends = np.flatnonzero(is_last) + 1
            lengths = np.diff(ends, prepend=0)
            min_ranks = np.repeat(np.minimum.reduceat(ranks, ends - lengths), lengths)
            is_active = min_ranks != _NO_MERGE_RANK
            token_ids[positions[~is_active]] = symbols[~is_active]

            pair_starts = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            symbols[pair_starts], is_last[pair_starts] = (
                self.merged[ranks[pair_starts]],
                is_last[pair_starts + 1],
            )
            ranks[pair_starts], ranks[pair_starts - 1], is_active[pair_starts + 1] = (
                -1,
                -1,
                False,
            )
            remaining = np.flatnonzero(is_active)
            symbols = symbols[remaining]
            positions = positions[remaining]
            ranks = ranks[remaining]
            is_last = is_last[remaining]
            stale_indices = np.flatnonzero(ranks < 0)
        return token_ids

    def _ranks_of(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        keys = _pack_pair_keys(left_ids, right_ids)
        indices = np.searchsorted(self.pairs, keys)
        return np.where(
            self.pairs[indices] == keys, self.ranks[indices], _NO_MERGE_RANK
        )


def _pack_pair_keys(left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
    return left_ids.astype(np.int64) << 32 | right_ids


def _drop_overlapping_pairs(pair_starts: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of overlapping pairs (as in ``aaa``), starting with the leftmost."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(pair_starts, prepend=-2) > 1, pair_starts, 0)
    )
    return pair_starts[(pair_starts - run_starts) & 1 == 0]


def _validate_tokenizer(tokenizer: dict) -> None:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    added_tokens = tokenizer["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model.get("type"), pre_tokenizer.get("type"), tokenizer["normalizer"])
        != ("BPE", "ByteLevel", None)
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[option]
            for token in added_tokens
            for option in ("lstrip", "rstrip", "single_word")
        )
        or len({token["normalized"] for token in added_tokens}) > 1
    ):
        raise ValueError(
            "only plain byte-level BPE is supported: no normaliser, prefix space, affixes or dropout"
        )
