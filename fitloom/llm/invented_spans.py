"""A small synthetic training set for the PII tagger. All names, places, numbers and keys are randomly generated.

Alongside names, addresses and identifiers, it includes hard negatives: headings, dates, versions and digests.
Names are learned from context, such as a title or greeting, since word shape alone cannot tell them from headings.
"""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from fitloom.llm.cue_words import CUE_WORDS
from fitloom.llm.personal_data import LABELLED_SCHEMA
from fitloom.llm.shape_tagger import Span
from fitloom.operators.bounded import create_small_df

# Template syntax: [type:...] is a labelled span, <type> a cue word, <Type> a capitalised cue word, and (a|b) a random choice.
# w is a word, W a capitalised word, I an uppercase letter, 9 a digit, N a small number, H a hex string and K a random key.
PII_TEMPLATES = (
    "<Title>(.|) [name:(W|W W|W W|I. W|W I. W|W W-W)]",
    "<Greeting>(|,) [name:(W W|W I. W|W-W W)]",
    "(<title>|<greeting>|<greeting>,) [name:W W]",
    "<Greeting> <Title>(.|) [name:(W|W W)]",
    "(<Role>:|<Role>|<role>|<role>:) [name:(W W|W W|W I. W|W W-W)]",
    "(<Role>|<role>) w [name:(W W|W W|W I. W|W W-W)]",
    "[address:N (W|W W) <Street after>]",
    "[address:N(,|) (<street before>|<Street before>) (W|W W|w W)]",
    "[address:<Street before> (W|W W|w W) N]",
    "[address:W <Street between> N]",
    "[phone:(999-999-9999|999.999.9999|+99 999 9999999|+99 9 99 99 99 99)]",
    "[national_id:999-99-9999]",
    "[card:(9999 9999 9999 9999|9999-9999-9999-9999|9999999999999999)]",
    "[ip:N.99.N.N]",
    "[email:(w|w.w|w.99|w99)@(w|w9.w).w]",
    "(<credential>:|<credential> =|<credential> w|<Credential>) [secret:(H|K)]",
    '<credential>( =|:) "[secret:(H|K)]"',
)
NON_PII_TEMPLATES = (
    "(9999-99-99|99/99/9999|99.99.9999|99-99-9999|9999-9999|99:99:99|9999-99-99 99:99)",
    "(N W 9999|9 W 9999|99 W 9999|W N, 9999)",
    "(N W W|W W N|W N|N W|N w W)",
    "(v9.9.9|9.99.9|9.9|$9,999.99|99.9%|999,999,999|9999|999999|999-9-99-999999-9|N N N|9999 9999)",
    "(<digest>|<Digest>|<digest>:|<digest> =|<digest> w) H",
    "(w. W W|W W|W W W|W W W W|W w W W|W W, W|I. W|W-W W|III W W)",
    "(W W W W W W W W W W W W|W, W, W, W, W, W, W, W|W. W. W. W. W.|w W W W W W W|I I I I I I I I)",
    "w w W W",
    "(WWW|wWW|wIIIIIwIIIIw|w_w_w|w.w|w.w/w)",
    "(**W W** W|W.*** W*** w***|w.### W.### W###|## W W|W & W W)",
    "(<title>|<greeting>|<role>|<street after>|<street before>)(.|.|!|?|. W) W w",
    "(<title>|<greeting>|<street after>|<street before>) W w",
    "(<title>|<greeting>|<role>) w(.|!|,) W w",
    "(<Title>|<Greeting>|<Role>|<Street after>|<Street before>|<Credential>)(|,) w (w|W)",
    "(N|W|w) (<street after>|<street before>|<street between>|<credential>) w",
)

_TEMPLATE_PART_PATTERN = re.compile(r"\[(\w+):(.*?)\]|[^\[]+")


def generate_synthetic_examples(
    spark: SparkSession, n_rows: int = 3000, seed: int = 0
) -> DataFrame:
    """Generate ``n_rows`` rows of ``text`` and ``spans``, each a rendered template surrounded by random words."""
    rng = random.Random(seed)
    templates = PII_TEMPLATES + 2 * NON_PII_TEMPLATES
    return create_small_df(
        spark,
        [example(templates[i % len(templates)], rng) for i in range(n_rows)],
        LABELLED_SCHEMA,
    )


def example(template: str, rng: random.Random) -> tuple[str, list[Span]]:
    """Render one line from ``template`` and return its text and labelled spans."""
    line = f"(|w |W |W w |w w, |w w. |w w w ){template}(|.| w w|, w w|. W w| w. W| w W| w N|, W)"
    resolved = re.sub(r"\((.*?)\)", lambda match: rng.choice(match[1].split("|")), line)
    text, spans = "", []
    for part in _TEMPLATE_PART_PATTERN.finditer(resolved):
        rendered = re.sub(
            r"<.*?>|.", lambda match: _sample_symbol(match[0], rng), part[2] or part[0]
        )
        spans += [(part[1], len(text), len(text) + len(rendered))] if part[1] else []
        text += rendered
    return text, spans


def _sample_symbol(symbol: str, rng: random.Random) -> str:
    match symbol:
        case "w" | "W":
            word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 11)))
            return word.capitalize() if symbol == "W" else word
        case "I" | "9":
            return rng.choice(
                string.ascii_uppercase if symbol == "I" else string.digits
            )
        case "N":
            return str(int(10 ** rng.uniform(0, 3.4)))
        case "H":
            return rng.randbytes(rng.choice([16, 20, 32])).hex()
        case "K":
            return "".join(
                rng.choices(
                    string.ascii_letters + 2 * string.digits, k=rng.randint(16, 40)
                )
            )
    if symbol.startswith("<"):
        word = rng.choice(CUE_WORDS[symbol[1:-1].lower()])
        return word.capitalize() if symbol[1].isupper() else word
    return symbol
