"""Sample documents for the tests. All texts, names, numbers and credentials are synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from fitloom.llm.corpus import SCHEMAS
from fitloom.operators.bounded import create_small_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "document",
        "counts",
        "kept",
        "n_words",
        "n_hit",
        "spans",
        "node",
        "component",
        "place",
        "path",
        "epoch",
    ),
    *(
        "n_tokens",
        "draw",
        "score",
        "toxic",
        "language",
        "origin",
        "x0",
        "row_key",
        "shard",
        "start",
        "odd.name",
    ),
)


def generate_prose(seed, n_words, line_words=15):
    """Generate random words of two to four syllables, in lines that end with a full stop."""
    rng = random.Random(str(seed))
    syllables = [consonant + vowel for consonant in "bdklmnrstv" for vowel in "aeiou"]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + line_words]) + "."
        for start in range(0, n_words, line_words)
    )


def documents(texts, first_id=0, lang="en", source="web"):
    """Build rows for the documents table with consecutive ids."""
    return [
        (doc_id, text, lang, source, len(text or ""))
        for doc_id, text in enumerate(texts, first_id)
    ]


EDGE_CASE_ROWS = [
    (9001, None, None, None, None),
    (9002, "", "en", None, 0),
    (9003, " \t\r\n\x0b\x0c ", None, "web", 7),
    (9004, "One", "en", "web", 3),
    *[(9005, generate_prose("twice", 40), "en", "web", None)] * 2,
    (9006, generate_prose("first version", 30), "en", "web", 1),
    (9006, generate_prose("second version", 50), "de", "web", 2),
    (None, generate_prose("no id", 30), "en", "web", 3),
    (None, None, None, None, None),
    (
        -7,
        "Ünïcödé 😀 漢字 joined words \x00 İstanbul\r\n<|endoftext|> it's  2  spaces ",
        "xx",
        "web",
        4,
    ),
    (9007, generate_prose("long", 40_000), "en", "web", 5),
    (2**63 - 1, "q" * 150_000, "en", "web", 6),
]


def frame(spark, rows, num_partitions=3):
    """Create a documents DataFrame with extra columns that conflict with the operators' internal column names."""
    df = create_small_df(spark, rows, SCHEMAS["documents"]).repartition(num_partitions)
    return df.select(
        "*", *(lit(f"extra {name}").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def core_rows(result):
    """Assert that a filter passed the extra columns through unchanged, and return its rows without them."""
    assert result.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        *CONFLICTING_COLUMN_NAMES,
    ]
    rows = result.collect()
    assert all(
        row[5:] == tuple(f"extra {name}" for name in CONFLICTING_COLUMN_NAMES)
        for row in rows
    )
    return [row[:5] for row in rows]


def write_corpus(spark, data_dir, **tables):
    """Write lists of tuples as Parquet tables in ``data_dir``. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        df = (
            frame(spark, rows)
            if name == "documents"
            else create_small_df(spark, rows, schema)
        )
        pq.write_table(df.toArrow(), data_dir / f"{name}.parquet")
    return str(data_dir)
