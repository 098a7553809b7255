"""Cue words that indicate the entity type of nearby tokens, in English, German, French and Spanish."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fitloom.llm.words import TokenizedBatch

CUE_WORDS = {
    "title": (
        "mr",
        "mrs",
        "ms",
        "dr",
        "prof",
        "herr",
        "frau",
        "monsieur",
        "madame",
        "mme",
        "señor",
        "señora",
        "sra",
    ),
    "greeting": (
        "dear",
        "hello",
        "regards",
        "sincerely",
        "liebe",
        "lieber",
        "cher",
        "chère",
        "estimado",
        "estimada",
    ),
    "role": (
        "name",
        "contact",
        "author",
        "patient",
        "customer",
        "signed",
        "attn",
        "kontakt",
        "nom",
        "nombre",
    ),
    "street after": (
        "street",
        "st",
        "road",
        "rd",
        "avenue",
        "ave",
        "lane",
        "drive",
        "boulevard",
        "blvd",
    ),
    "street before": ("rue", "allée", "chemin", "calle", "avenida", "plaza"),
    "street between": ("straße", "strasse", "weg", "platz", "gasse"),
    "credential": (
        "token",
        "password",
        "secret",
        "key",
        "api_key",
        "bearer",
        "passwort",
    ),
    "digest": ("commit", "revision", "hash", "checksum", "sha1", "sha256", "md5"),
}
# Size of a cue's context window, in tokens on each side.
MAX_CUE_DISTANCE = 4

_PUNCTUATION = "\"'().,:;!?="
_CUE_VOCABULARY = pa.array(
    [word for words in CUE_WORDS.values() for word in words], pa.large_string()
)
_CUE_TYPE_IDS = np.array(
    [type_id for type_id, words in enumerate(CUE_WORDS.values(), 1) for _ in words]
    + [0]
)
# Token prefix and suffix shapes, other than the default of a lowercase letter. The first matching pattern wins.
_PREFIX_PATTERNS = (r"^[A-Z]\.?$", r"^\p{Lu}", "^[0-9]", r"^\PL")
_SUFFIX_PATTERNS = (",$", ":$", "[.!?]$")


def has_cue(text: str) -> bool:
    """Return whether the text contains a cue word."""
    return any(
        word.strip(_PUNCTUATION) in cues
        for word in text.lower().split()
        for cues in CUE_WORDS.values()
    )


def encode_cue_features(texts: pa.Array, line_ids: np.ndarray) -> np.ndarray:
    """Encode three features per whitespace-delimited token: its cue type and the paths to the previous and next cue.

    A path encodes the cue's type and the prefix and suffix shapes of the tokens from the cue to this token. A feature
    is 0 if there is no such cue on the token's line, as given by ``line_ids``. Consecutive repeats of a word are not cues.
    """
    words = TokenizedBatch(texts)
    normalized = pc.utf8_lower(pc.ascii_trim(words.vocabulary, _PUNCTUATION))
    cue_types = _CUE_TYPE_IDS[
        pc.index_in(normalized, _CUE_VOCABULARY).fill_null(-1).to_numpy()
    ][words.codes]
    repeats = np.flatnonzero(
        (words.codes[1:] == words.codes[:-1]) & (line_ids[1:] == line_ids[:-1])
    )
    cue_types[repeats] = cue_types[repeats + 1] = 0

    def encode_shape(positions: np.ndarray, patterns: tuple[str, ...]) -> np.ndarray:
        tokens = words.vocabulary.take(words.codes[positions])
        matches = [
            pc.match_substring_regex(tokens, pattern).to_numpy(zero_copy_only=False)
            for pattern in patterns
        ]
        return np.select(matches, range(1, len(patterns) + 1))

    features = np.zeros((len(cue_types), 3), np.int32)
    cue_positions = np.flatnonzero(cue_types)
    line_ids = np.append(line_ids, -1)
    features[cue_positions, 0] = 5 * cue_types[cue_positions] + encode_shape(
        cue_positions, _PREFIX_PATTERNS
    )
    for column, step in (1, 1), (2, -1):
        positions, paths = cue_positions, features[cue_positions, 0]
        for _ in range(MAX_CUE_DISTANCE):
            same_line = line_ids[positions + step] == line_ids[positions]
            positions, paths = positions[same_line] + step, paths[same_line]
            paths = (
                20 * paths
                + 5 * encode_shape(positions - (step > 0), _SUFFIX_PATTERNS)
                + encode_shape(positions, _PREFIX_PATTERNS)
            )
            features[positions, column] = paths
            positions, paths = (
                positions[cue_types[positions] == 0],
                paths[cue_types[positions] == 0],
            )
    return features
