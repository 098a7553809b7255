"""Test licence detection against brute-force Dice scoring of every passage."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fitloom.llm import jobs
from fitloom.llm.licence_templates import LicenceTemplate, build_default_templates
from fitloom.llm.licences import TemplateIndex, scan_licences
from tests.llm import plain
from tests.llm.samples import documents, frame, generate_prose
from tests.support import assert_same_rows

LICENCE_BY_NOTICE = {
    "GNU General Public License, version 3": "GPL-3.0",
    "All rights reserved": "LicenseRef-All-Rights-Reserved",
    "CC BY-NC 4.0": "CC-BY-NC-4.0",
    "the MIT License": "MIT",
    "Apache License, Version 2.0": "Apache-2.0",
}


def dice(a, b):
    bigrams_a = set(plain.windows(a, 2))
    bigrams_b = set(plain.windows(b, 2))
    return 2 * len(bigrams_a & bigrams_b) / (len(bigrams_a) + len(bigrams_b))


@given(
    st.lists(st.text("abcd", min_size=2, max_size=8), min_size=1, max_size=3),
    st.text("abcde", max_size=24),
)
@settings(deadline=None, max_examples=300)
def test_pruning_preserves_best_passage(template_texts, text):
    index = TemplateIndex(
        [
            LicenceTemplate(template, "permissive", " ".join(template))
            for template in template_texts
        ],
        0.7,
    )
    matches = index.matches(pa.array(["a", " ".join(text), "b c"]))[1]
    passages = [text[start:end] for end in range(len(text) + 1) for start in range(end)]
    best_score = max(
        (
            dice(passage, template)
            for passage in passages
            for template in template_texts
        ),
        default=0,
    )
    assert max((match[2] for match in matches), default=None) == (
        best_score if best_score >= 0.7 else None
    )
    assert all(
        score == dice(text[start // 2 : (end + 1) // 2], template)
        for template, _, score, start, end in matches
    )


def test_repeated_words_do_not_truncate_match():
    index = TemplateIndex([LicenceTemplate("X", "permissive", "a b c d e")], 0.85)
    assert [
        match[2] for match in index.matches(pa.array(["a b " + "c " * 500 + "d e"]))[0]
    ] == [8 / 9]


def test_each_default_template_matches_only_itself():
    templates = build_default_templates()
    texts = [
        f"{generate_prose(i, 20)} {template.text}\n{generate_prose(-i, 9)}"
        for i, template in enumerate(templates)
    ]
    matches_per_text = TemplateIndex(templates, 0.85).matches(pa.array(texts))
    assert [[match[:3] for match in matches] for matches in matches_per_text] == [
        [(*template[:2], 1.0)] for template in templates
    ]


def test_detects_reworded_and_combined_notices(spark):
    mit_text = max(
        (
            template.text
            for template in build_default_templates()
            if template.licence == "MIT"
        ),
        key=len,
    )
    commented_text = (
        " ".join(mit_text.split())
        .upper()
        .replace("DOCUMENTATION", "HELP")
        .replace(", ", ",\n// ")
    )
    texts = [
        f"😀 {commented_text}",
        "«Released under the MIT Licence». All rights reserved.",
        "Rights were reserved.",
    ]
    reworded, combined, unmatched = (
        scan_licences(frame(spark, documents(texts))).orderBy("doc_id").collect()
    )
    assert (
        reworded.licence == "MIT"
        and 0.95 < reworded.dice < 1
        and reworded.matches[0][3:] == (2, len(texts[0]) - 1)
    )
    passages = [texts[1][match.start : match.end] for match in combined.matches]
    assert passages == ["Released under the MIT Licence", "All rights reserved"]
    assert combined.category == "permissive" and unmatched[1:] == (None, None, None, [])


def test_identifies_common_licence_headers(spark):
    bsd_text = max(
        (
            template.text
            for template in build_default_templates()
            if template.licence == "BSD-3-Clause"
        ),
        key=len,
    )
    # The copyright holder is fictional.
    headers = {
        "BSD-3-Clause": f"Copyright (c) 2020, Example Works\nAll rights reserved.\n\n{bsd_text}",
        "CC-BY-NC-3.0": "This work is licensed under a Creative Commons Attribution-NonCommercial 3.0 Unported License",
        "GPL-3.0": "  GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\n Everyone is permitted to copy",
        "Apache-2.0": "  Apache License\n Version 2.0, January 2004\n\nTERMS AND CONDITIONS FOR USE",
        "CC-BY-ND-2.0": "Code released under the MIT License. Pictures licensed under CC BY-ND 2.0.",
        "LicenseRef-All-Rights-Reserved": "Copyright 2020 Example Works. All rights reserved.",
    }
    licences_df = scan_licences(frame(spark, documents(headers.values())))
    assert_same_rows(licences_df.select("doc_id", "licence"), enumerate(headers))


def test_overlapping_matches_break_ties_by_length_then_template_order():
    template_texts = {"short": "a b", "long": "a b c", "later": "b c d"}
    index = TemplateIndex(
        [
            LicenceTemplate(name, "permissive", text)
            for name, text in template_texts.items()
        ],
        0.9,
    )
    assert [match[0] for match in index.matches(pa.array(["a b c d"]))[0]] == ["long"]


def test_job_finds_corpus_notices_without_false_positives(spark, corpus, corpus_dir):
    expected = [
        (
            row[0],
            next(
                (
                    licence
                    for notice, licence in LICENCE_BY_NOTICE.items()
                    if notice in (row[1] or "")
                ),
                None,
            ),
        )
        for row in corpus["documents"]
    ]
    assert sum(licence is not None for _, licence in expected) > 3
    assert_same_rows(
        jobs.licence_findings(spark, corpus_dir).select("doc_id", "licence"), expected
    )


def test_rejects_single_word_template():
    with pytest.raises(ValueError, match="two words"):
        TemplateIndex([LicenceTemplate("MIT", "permissive", "MIT")], 0.9)
