"""Brute-force reference implementations of the corpus operators, written directly from their definitions."""

import hashlib
import re
from collections import Counter
from itertools import combinations


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def bare_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def windows(sequence, width):
    return [
        tuple(sequence[start : start + width])
        for start in range(len(sequence) - width + 1)
    ]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaks(texts, benchmark_items, ngram_size_fn):
    """Yield each text's word count, contaminated word count and matching benchmark item ids.

    ``ngram_size_fn`` maps an item's word count to its n-gram size.
    """
    item_ids_by_ngram = {}
    for item_id, text in benchmark_items:
        if tokens := bare_words(text):
            for ngram in windows(tokens, ngram_size_fn(len(tokens))):
                item_ids_by_ngram.setdefault(ngram, set()).add(item_id)
    for text in texts:
        tokens = bare_words(text)
        matched_positions = set()
        matched_ids = set()
        for ngram_size in set(map(len, item_ids_by_ngram)):
            for start, ngram in enumerate(windows(tokens, ngram_size)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + ngram_size))
                    matched_ids |= item_ids_by_ngram[ngram]
        yield len(tokens), len(matched_positions), sorted(
            map(str, matched_ids - {None})
        )


def find_duplicate_clusters(rows, shingle_size):
    """Cluster near-duplicates at a Jaccard similarity threshold of 0.8.

    Return each row's id, distinct shingle count, cluster id (the lowest id in its connected component)
    and whether the cluster id is its own.
    """
    token_lists = [words(lower(row[1])) for row in rows]
    shingle_sets = [
        set(windows(tokens, min(shingle_size, len(tokens)))) if tokens else set()
        for tokens in token_lists
    ]
    cluster_ids = {row[0]: row[0] for row in rows}
    for (id_a, shingles_a), (id_b, shingles_b) in combinations(
        [(row[0], shingles) for row, shingles in zip(rows, shingle_sets) if shingles], 2
    ):
        n_shared = len(shingles_a & shingles_b)
        if None not in (id_a, id_b) and 100 * n_shared >= 80 * (
            len(shingles_a) + len(shingles_b) - n_shared
        ):
            min_id, max_id = sorted((cluster_ids[id_a], cluster_ids[id_b]))
            cluster_ids = {
                doc_id: min_id if cluster_id == max_id else cluster_id
                for doc_id, cluster_id in cluster_ids.items()
            }
    return [
        (row[0], len(shingles), cluster_ids[row[0]], cluster_ids[row[0]] == row[0])
        for row, shingles in zip(rows, shingle_sets)
    ]


def without_repeats(rows, ngram_size):
    """Yield each row's id, word count and the words left after removing all but the first occurrence of each n-gram."""
    ranked_docs = [
        (2**63 - 1 if row[0] is None else row[0], words(row[1])) for row in rows
    ]
    first_occurrence = {}
    for rank, tokens in ranked_docs:
        for start, ngram in enumerate(windows(tokens, ngram_size)):
            first_occurrence[ngram] = min(
                first_occurrence.get(ngram, (rank, start)), (rank, start)
            )
    for row, (rank, tokens) in zip(rows, ranked_docs):
        duplicate_starts = [
            start
            for start, ngram in enumerate(windows(tokens, ngram_size))
            if first_occurrence[ngram] < (rank, start)
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(ngram_size)
        }
        yield row[0], len(tokens), [
            word
            for position, word in enumerate(tokens)
            if position not in removed_positions
        ]


def text_counts(text):
    """Count the words, characters in words, symbols, duplicate lines and words in repeated 5-grams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngram_counts = Counter(ngrams := windows(tokens, 5))
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def find_pii_spans(text):
    """Return the spans of valid email addresses, IP addresses, card numbers and phone numbers."""

    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_luhn_valid(digits):
        return (
            sum(
                (2 * n - 9 * (n > 4)) if i % 2 else n
                for i, n in enumerate(reversed(digits))
            )
            % 10
            == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 14 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 10 <= len(extract_digits(match)) <= 15,
        ),
    }
    if not re.search("[0-9@]", text or ""):
        return []
    spans = [
        (pii_type, *m.span())
        for pii_type, (pattern, is_valid) in detectors.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(
                min(row[j] + 1, previous_row[j + 1] + 1, previous_row[j] + (x != y))
            )
    return row[-1]
