"""Text encoding with the tokenizers library, cached so that frequent words are tokenized only once."""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from fitloom.llm.batches import chunk_bounds_by_size
from fitloom.llm.words import (
    lengths_to_offsets,
    concat_ranges,
    build_string_array,
    get_utf8_bytes,
)

CACHE_BYTES = 20 << 20
_BYTES_PER_CALL = 64 << 10


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> TextEncoder:
    """Return the encoder for a ``tokenizer.json`` definition, cached across the tasks of a worker."""
    # Disable tokenizer multithreading by default, since Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(definition)


class TextEncoder:
    """Caching encoder that matches ``Tokenizer.encode(text, add_special_tokens=False)`` without truncation or padding.

    A byte-level tokenizer never produces a token that spans from a visible character into whitespace,
    or from a letter into punctuation. Texts are split at these boundaries and the token ids of each
    piece are cached. For other tokenizers, texts are encoded without splitting.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.may_cut = _supports_splitting(self.tokenizer)
        self.pieces = pa.array([], pa.large_string())
        self.ids = np.zeros(0, np.uint32)
        self.offsets = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        raw, text_offsets = get_utf8_bytes(texts)
        is_boundary = (
            _find_token_boundaries(raw)
            if self.may_cut
            else np.zeros(len(raw) + 1, bool)
        )
        is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        pieces = build_string_array(raw, piece_offsets).dictionary_encode()
        ids, starts, lengths = self._look_up(pieces.dictionary)
        codes = pieces.indices.to_numpy()
        starts, lengths = starts[codes], lengths[codes]
        return (
            ids[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[np.searchsorted(piece_offsets, text_offsets)],
        )

    def _look_up(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat token id array and each distinct piece's start and length in it, encoding cache misses."""
        piece_indices = pc.index_in(self.pieces, pieces).fill_null(-1).to_numpy()
        slots = np.full(len(pieces), -1)
        cache_hits = np.flatnonzero(piece_indices >= 0)
        slots[piece_indices[cache_hits]] = cache_hits
        new_pieces = pieces.filter(slots < 0)
        slots[slots < 0] = len(self.pieces) + np.arange(len(new_pieces))

        ids, offsets = [self.ids], [self.offsets]
        for start, end in chunk_bounds_by_size(
            pc.binary_length(new_pieces).to_numpy(), _BYTES_PER_CALL
        ):
            encodings = self.tokenizer.encode_batch_fast(
                new_pieces[start:end].to_pylist(), add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(id_lists), np.uint32))
            offsets.append(offsets[-1][-1] + np.cumsum(list(map(len, id_lists))))
        ids = np.concatenate(ids)
        offsets = np.concatenate(offsets)
        # No eviction is needed: frequent pieces appear early, so the cache just stops growing once full.
        if self.pieces.nbytes + new_pieces.nbytes <= CACHE_BYTES:
            self.pieces, self.ids, self.offsets = (
                pa.concat_arrays([self.pieces, new_pieces]),
                ids,
                offsets,
            )
        return ids, offsets[slots], offsets[slots + 1] - offsets[slots]


def _find_token_boundaries(raw: bytes) -> np.ndarray:
    """Return a mask of the byte offsets in UTF-8 text that are guaranteed byte-level token boundaries."""
    data = np.frombuffer(raw, np.uint8)
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_visible = (data > ord(" ")) & (data <= ord("~"))
    # Two-byte characters from U+00C0 on are never whitespace; up to U+027F, all but U+00D7 and U+00F7 are letters.
    lead, trail = data[:-1], data[1:]
    is_visible[1:] |= (lead >= 0xC3) & (lead <= 0xDF)
    is_letter[1:] |= (lead >= 0xC3) & (lead <= 0xC9) & (trail != 0x97) & (trail != 0xB7)
    is_whitespace = (trail == ord(" ")) | (trail == ord("\n"))
    is_punctuation = (trail >= ord("!")) & (trail <= ord("/"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_visible[:-1] & is_whitespace) | (
        is_letter[:-1] & is_punctuation
    )
    return is_boundary


def _supports_splitting(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.rstrip
            or token.single_word
            or _find_token_boundaries(token.content.encode()).any()
            for token in added_tokens
        )
    )
