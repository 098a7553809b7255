"""Fuzzy matching against a lexicon of abusive terms, with hits weighted by edit distance and context."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fitloom.llm.levenshtein import STEM_WILDCARD, FuzzyTrie
from fitloom.llm.words import NOT_ALPHANUMERIC, TokenizedBatch, lengths_to_offsets

# Default weights for hits at edit distance 0, 1 and 2, used unless labelled data indicates otherwise.
EDIT_DISTANCE_WEIGHTS = (1.0, 0.8, 0.5)

_SEPARATORS = NOT_ALPHANUMERIC.replace(b"_", b"")


@dataclass(frozen=True)
class ContextWeights:
    """Weight multipliers for a hit, based on the context within ``window`` words of it.

    A term inside quotation marks, or after a reporting word such as "said", is more likely a citation than
    abuse. A term near a second-person word is more likely to target someone, unless it is a citation.
    """

    window: int = 8
    quoted: float = 0.3
    reported: float = 0.5
    addressed: float = 1.5
    # English, German, French and Spanish.
    reporting_words: tuple[str, ...] = (
        *(
            "said",
            "says",
            "wrote",
            "called",
            "quoted",
            "reported",
            "shouted",
            "word",
            "words",
            "term",
            "slur",
        ),
        *("sagte", "schrieb", "nannte", "zitierte", "wort", "begriff"),
        *("dit", "écrit", "traité", "déclaré", "mot", "terme"),
        *("dijo", "escribió", "llamó", "citó", "palabra", "término"),
    )
    addressing_words: tuple[str, ...] = (
        *("you", "your", "yourself"),
        *("dich", "dein", "deine", "bist"),
        *("tu", "toi", "vous"),
        *("tú", "eres", "usted"),
    )

    def factors(self, words: TokenizedBatch, hits: np.ndarray) -> np.ndarray:
        """Return the context multiplier for each word index in ``hits``. Windows do not cross text boundaries."""
        rows = words.owners[hits]
        window_start = np.maximum(hits - self.window, words.offsets[rows])
        window_end = np.minimum(hits + self.window + 1, words.offsets[rows + 1])

        def has_cue(
            cues: Sequence[str], start: np.ndarray, stop: np.ndarray
        ) -> np.ndarray:
            cumulative_counts = lengths_to_offsets(
                words.places_in(pa.array(cues, pa.large_string())) >= 0
            )
            return cumulative_counts[stop] > cumulative_counts[start]

        # A hit is quoted if an odd number of quotation marks precede it on its line and the quote closes on that line.
        raw_bytes = np.frombuffer(words.raw, np.uint8)
        quote_positions = np.flatnonzero(raw_bytes == ord('"'))
        line_breaks = np.union1d(
            np.flatnonzero(raw_bytes == ord("\n")), words.text_offsets
        )
        line = np.searchsorted(line_breaks, words.starts[hits], "right")
        quotes_at_start, quotes_at_hit, quotes_at_end = np.searchsorted(
            quote_positions,
            [line_breaks[line - 1], words.starts[hits], line_breaks[line]],
        )
        is_quoted = ((quotes_at_hit - quotes_at_start) % 2 == 1) & (
            quotes_at_end > quotes_at_hit
        )
        is_reported = has_cue(self.reporting_words, window_start, hits)
        is_addressed = (
            has_cue(self.addressing_words, window_start, window_end)
            & ~is_quoted
            & ~is_reported
        )
        return (
            self.quoted**is_quoted
            * self.reported**is_reported
            * self.addressed**is_addressed
        )


@dataclass(frozen=True)
class Lexicon:
    """Lowercase ``terms``, each with a row of ``weights`` indexed by edit distance.

    ``innocent`` is an allowlist of words that are never treated as misspellings, however close they are to a term.
    """

    terms: tuple[str, ...]
    weights: np.ndarray
    innocent: pa.Array

    @classmethod
    def of(cls, terms: Sequence[str], innocent: Sequence[str] = ()) -> Lexicon:
        """Build a lexicon with default weights from a list of words and of stems ending in ``*``."""
        weights = np.tile(EDIT_DISTANCE_WEIGHTS, (len(terms), 1))
        return cls(
            tuple(term.lower() for term in terms),
            weights,
            pa.array(innocent, pa.large_string()),
        )

    def hits(self, words: TokenizedBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of the words that match a term, with their term indices and edit distances."""
        term_ids, edits = trie_of(self.terms).match(words.vocabulary)
        allowlisted = (
            pc.index_in(self.innocent, words.vocabulary).drop_null().to_numpy()
        )
        term_ids[allowlisted[edits[allowlisted] > 0]] = -1
        hits = np.flatnonzero((term_ids >= 0)[words.codes])
        return hits, term_ids[words.codes[hits]], edits[words.codes[hits]]


@lru_cache(maxsize=1)
def trie_of(terms: tuple[str, ...]) -> FuzzyTrie:
    """Build the fuzzy matcher for ``terms``, cached across a worker's tasks. Longer words allow more edits."""
    return FuzzyTrie(
        terms,
        [
            0 if term.endswith(STEM_WILDCARD) else (len(term) >= 4) + (len(term) >= 9)
            for term in terms
        ],
    )


def split_lexicon_words(texts: pa.Array) -> TokenizedBatch:
    """Tokenize texts after lowercasing, normalizing quotation marks and replacing letter-masking symbols with ``_``."""
    texts = pc.replace_substring_regex(pc.utf8_lower(texts), "[“”„«»]", '"')
    texts = pc.replace_substring_regex(texts, r"[\x{A0}-\x{BF}\x{2000}-\x{206F}]", " ")
    return TokenizedBatch(
        pc.replace_substring_regex(texts, r"([a-z])[*!@$]([a-z])", r"\1_\2"),
        _SEPARATORS,
    )
