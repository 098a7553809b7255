"""MinHash signatures and sequential Bayesian candidate pruning (Satuluri and Parthasarathy, 2012)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash

from fitloom.llm.words import (
    LOWER_CASE,
    WHITE_SPACE,
    TokenizedBatch,
    compute_rolling_hashes,
)
from fitloom.operators.hashing import splitmix64

NUM_HASHES = 288
HASH_BATCH_SIZE = 32

_MULTIPLIERS = splitmix64(np.arange(NUM_HASHES, dtype=np.uint64)).astype(np.uint32) | 1
_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``threshold``. LSH banding and pruning are each tuned to a false negative rate of about ``miss_probability``
    for pairs at the threshold. The rate is far lower for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-6

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.miss_probability < 1
        ):
            raise ValueError(
                "shingles need a word or more, and the threshold and miss probability are shares"
            )
        if not self.band_width:
            raise ValueError(
                f"{NUM_HASHES} hashes cannot reach this miss probability at so low a threshold"
            )

    @cached_property
    def band_width(self) -> int:
        """The largest number of hashes per LSH band that meets ``miss_probability`` for a pair at the threshold."""
        miss_rates = {
            width: (1 - self.threshold**width) ** (NUM_HASHES // width)
            for width in range(1, HASH_BATCH_SIZE + 1)
        }
        return max(
            (
                width
                for width, miss_rate in miss_rates.items()
                if miss_rate <= self.miss_probability
            ),
            default=0,
        )

    @cached_property
    def fewest_matches(self) -> list[int]:
        """The minimum cumulative match count a pair needs after each batch of hashes to avoid being pruned.

        Under a uniform prior, ``m`` matches in ``n`` hashes give the similarity a Beta(m + 1, n - m + 1) posterior.
        Its mass above the threshold ``t`` equals the probability that Binomial(n + 1, t) is at most ``m``.
        """
        t = self.threshold
        batch_miss_rate = self.miss_probability * HASH_BATCH_SIZE / NUM_HASHES
        min_matches = []
        for n in range(HASH_BATCH_SIZE, NUM_HASHES + 1, HASH_BATCH_SIZE):
            posterior = accumulate(
                math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m) for m in range(n)
            )
            min_matches.append(sum(mass < batch_miss_rate for mass in posterior))
        return min_matches

    def sketch(
        self, texts: pa.Array
    ) -> tuple[list[int], list[bytes | None], list[bytes | None]]:
        """Return each text's shingle count, 128-bit shingle set fingerprint and signature (one byte per hash)."""
        return tuple(zip(*map(self._sketch, self.hashed_shingles(texts))))

    def hashed_shingles(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles."""
        words = TokenizedBatch(texts, WHITE_SPACE, LOWER_CASE)
        hashes = words.hashes()
        return [
            self._distinct_windows(hashes[start:end])
            for start, end in pairwise(words.offsets)
        ]

    def first_shared_band(
        self, signatures: np.ndarray, a: np.ndarray, b: np.ndarray
    ) -> np.ndarray:
        """Return the first band in which all hashes match for each row pair ``a[i], b[i]``, or -1 if there is none."""
        bands = np.ascontiguousarray(
            signatures[:, : NUM_HASHES - NUM_HASHES % self.band_width]
        ).view(f"V{self.band_width}")
        band_codes = np.unique_inverse(bands).inverse_indices.astype(np.int32)
        band_matches = band_codes[a] == band_codes[b]
        return np.where(band_matches.any(axis=1), band_matches.argmax(axis=1), -1)

    def survivors(
        self, signatures: np.ndarray, a: np.ndarray, b: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row pairs ``a[i], b[i]`` that pass pruning. Most rejections happen after the first batch."""
        matches = np.zeros(len(a), np.int64)
        for batch, min_matches in zip(
            np.split(signatures, NUM_HASHES // HASH_BATCH_SIZE, axis=1),
            self.fewest_matches,
        ):
            matches += np.count_nonzero(batch[a] == batch[b], axis=1)
            is_candidate = matches >= min_matches
            a = a[is_candidate]
            b = b[is_candidate]
            matches = matches[is_candidate]
        return a, b

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the exact shingle set. A text with too few words has one shingle, and one without words has none."""
        words = text.lower().split()
        return set(
            zip(
                *(words[shift:] for shift in range(min(self.shingle_words, len(words))))
            )
        )

    def reaches(
        self, numerator: int | np.ndarray, denominator: int | np.ndarray
    ) -> bool | np.ndarray:
        """Return whether ``numerator / denominator`` is at least the threshold, using exact integer arithmetic."""
        return (
            numerator * self._ratio.denominator >= denominator * self._ratio.numerator
        )

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def _distinct_windows(self, hashes: np.ndarray) -> np.ndarray:
        if not len(hashes):
            return hashes
        shingles = np.sort(
            compute_rolling_hashes(hashes, min(self.shingle_words, len(hashes)))
        )
        return shingles[np.append(True, shingles[1:] != shingles[:-1])]

    def _sketch(self, shingles: np.ndarray) -> tuple[int, bytes | None, bytes | None]:
        if not len(shingles):
            return 0, None, None
        hashes32 = shingles.astype(np.uint32)[:, None] | 1
        min_hashes = np.full(NUM_HASHES, 2**32 - 1, np.uint32)
        for start in range(0, len(hashes32), _SHINGLE_BATCH_SIZE):
            np.minimum(
                min_hashes,
                (hashes32[start : start + _SHINGLE_BATCH_SIZE] * _MULTIPLIERS).min(
                    axis=0
                ),
                out=min_hashes,
            )
        # Reducing each minimum to one byte can only add matches, so it introduces no false negatives.
        signature = (min_hashes * np.uint32(0x9E3779B1) >> 24).astype(np.uint8)
        return len(shingles), xxhash.xxh3_128_digest(shingles), signature.tobytes()
