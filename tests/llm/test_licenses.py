"""Licence notices and expressions against hand-worked cases and a search word by word."""

from __future__ import annotations

import random
import re

import pytest

from plazalytics.llm import licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.mark.parametrize(
    ("text", "terms"),
    [
        ("MIT", ({"mit"}, 0.1)),
        ("MIT OR GPL-2.0-only", ({"mit", "gpl"}, 0.1)),
        ("mit and gpl-3.0+ or bsd-3-clause", ({"mit", "gpl", "bsd"}, 0.1)),
        ("MIT AND (GPL-2.0-only OR AGPL-3.0-or-later)", ({"mit", "gpl", "agpl"}, 0.7)),
        ("GPL-2.0-only WITH Classpath-exception-2.0 AND MIT", ({"gpl", "mit"}, 0.5)),
        ("((Apache-2.0", ({"apache"}, 0.1)),
        ("MIT OR (", ({"mit"}, 0.1)),
        ("MIT) OR GPL-2.0", ({"mit"}, 0.1)),
        ("MIT */ text", ({"mit"}, 0.1)),
        ("Own-1.0", ({"own"}, licenses.UNKNOWN)),
        ("OR MIT", None),
        ("()", None),
        ("", None),
    ],
)
def test_expressions(text, terms):
    assert licenses.evaluate_expression(text) == terms


def test_places_equal_a_search_word_by_word(spark):
    rng = random.Random(7)
    parts = ["mit", "MIT", "License", "license,", "apache", "general", "public", "lesser", "é", "x\n", "SPDX-License-Identifier: MIT OR GPL-2.0\n", "cc", "by", "nc"]
    texts = [None, "", "...", "MIT-License", "mitlicense", "mit license " * 5000]
    texts += [" ".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(150)]
    rows = [(k, t, "x") for k, t in enumerate([*texts, texts[-1]])]
    found = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id bigint, text string, id string")).collect()}
    assert len(found) == len(rows)
    for key, text, _ in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        want = [
            (k, licenses.PHRASES[phrase])
            for k in range(len(words))
            for phrase in licenses.BASE_PHRASES
            if words[k : k + phrase.count(" ") + 1] == phrase.split()
        ]
        assert found[key].n_words == len(words)
        assert [(p.start, p.label) for p in found[key].places if p.base] == want


def test_longer_phrases_and_tags_decide_the_limit(spark):
    texts = [
        "GNU Lesser General Public License",
        "License: none\nSPDX-License-Identifier: (MIT OR Apache-2.0)\nGPL-2.0",
        "CC BY-NC 4.0",
        "spdx license identifier without a value",
        "MIT License. All rights reserved.",
    ]
    rows = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    found = {r[0]: (r[1], r[2]) for r in rows.select("doc_id", licenses.label_list("places"), "limit").collect()}
    assert found == {0: ("gpl,lgpl", 0.5), 1: ("apache,mit", 0.1), 2: ("cc-by-nc", 0.9), 3: ("", 0.0), 4: ("mit,proprietary", 1.0)}


def test_no_documents(spark):
    assert licenses.scan_licenses(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
