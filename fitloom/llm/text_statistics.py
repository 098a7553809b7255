"""Counts that describe how a text is made up, as SQL expressions that need no shuffle."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from fitloom.llm.corpus import WORD, split_on_whitespace

REPEAT_WINDOW = 5
SYMBOL_PATTERN = r"[#*$%&|<>]"
_UPPERCASE_PATTERN = r"\p{Lu}"
_PUNCTUATION_PATTERN = r"[\p{P}\p{S}]"


def text_statistics(text: Column) -> Column:
    """A struct of counts for a text that is not null.

    ``n_words``, ``n_distinct_words`` and ``word_chars``, their code points; ``n_symbols``, ``n_capitals``
    and ``n_punctuation`` characters; ``n_lines`` with a word, and the ``n_dup_lines`` of them that equal
    an earlier one; and ``n_repeat_words``, which lie in a window of ``REPEAT_WINDOW`` words that the text
    has twice or more.
    """

    def counts(whole: Column, words: Column, lines: Column) -> Column:
        columns = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(whole, lit(SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_capitals": regexp_count(whole, lit(_UPPERCASE_PATTERN)),
            "n_punctuation": regexp_count(whole, lit(_PUNCTUATION_PATTERN)),
            "n_lines": size(lines),
            "n_distinct_words": size(array_distinct(words)),
        }
        return struct(
            *(column.cast("bigint").alias(name) for name, column in columns.items())
        )

    def of_text(whole: Column) -> Column:
        lines = F.filter(split(whole, "\n"), lambda line: line.rlike(WORD))
        return zip_with(
            array(split_on_whitespace(whole)),
            array(lines),
            lambda w, li: counts(whole, w, li),
        )[0]

    return _bind_once(text, of_text)


def _count_repeated_words(words: Column) -> Column:
    """Windows are spelt out and sorted only in the few texts where two of them have the same hash."""
    starts = sequence(lit(0), size(words) - REPEAT_WINDOW)
    hashes = transform(
        starts,
        lambda start: xxhash64(
            *(words[start + shift] for shift in range(REPEAT_WINDOW))
        ),
    )

    def spelt(hashed: Column, start: Column) -> Column:
        phrase = concat_ws(" ", F.slice(words, start + 1, REPEAT_WINDOW))
        return struct(
            hashed.alias("hash"), phrase.alias("phrase"), start.alias("start")
        )

    def count(hashed: Column) -> Column:
        recurring = _bind_once(
            sort_array(transform(hashed, spelt)), _repeated_window_starts
        )
        return when(
            size(array_distinct(hashed)) < size(hashed),
            _bind_once(recurring, _count_covered_words),
        ).otherwise(0)

    return when(size(words) > REPEAT_WINDOW, _bind_once(hashes, count)).otherwise(0)


def _repeated_window_starts(ordered: Column) -> Column:
    def has_equal_neighbour(window: Column, place: Column) -> Column:
        before, after = (get(ordered, place + step)["phrase"] for step in (-1, 1))
        return (window["phrase"] == before) | (window["phrase"] == after)

    return sort_array(F.filter(ordered, has_equal_neighbour)["start"])


def _count_covered_words(starts: Column) -> Column:
    added = transform(
        starts,
        lambda start, place: least(start - get(starts, place - 1), lit(REPEAT_WINDOW)),
    )
    return aggregate(added, lit(0), lambda total, words: total + words)


def _bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once; inside a lambda it would be computed for every element."""
    return transform(array(value), body)[0]
