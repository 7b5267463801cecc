"""Licence phrases against a plain search, and how rules resolve overlaps."""

from __future__ import annotations

import re
from itertools import product

import pytest

from rentlens.llm import licences

TEXTS = [
    None, "", "  ", "MIT License, mit license; Apache-License", "cc by", "CC-BY-NC 4.0 and cc  by!", "the mit licenses", "xcc by",
    "GNU General Public License, version 3 or any later version.", "gnu general public\n\nLICENSE gnu general public license",
    "Licensed under the Apache License, Version 2.0.", "This work is licensed under the GNU General Public License, version 3.",
    "SPDX-License-Identifier: MPL-2.0", "é apache license ü", "mit\x00license \x7f apache_license", "Kelvin K license mit",
    "plain text " * 50 + "Released under the MIT License.", "apache license " * 300,
]


def brute(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    places = [(i, label) for phrase, label in licences.PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    at = [i for i, _ in places]
    return len(words), len(places), min(at, default=None), max(at, default=None), ",".join(sorted({label for _, label in places}))


def test_phrases_match_a_plain_search(spark, data_dir):
    import pyarrow.parquet as pq

    texts = TEXTS + pq.read_table(f"{data_dir}/odd/documents.parquet", columns=["text"]).column("text").to_pylist()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, labels string")
    got = {r.doc_id: r for r in licences.scanned(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert got[i][1:6] == brute(text), text
        assert set(filter(None, got[i].base_labels.split(","))) <= set(got[i].labels.split(","))
        assert 0 <= got[i].score <= 1 and (got[i].score > 0) == bool(got[i].labels)
    assert licences.scanned(docs.limit(0)).collect() == []


@pytest.mark.parametrize("text,labels", [
    ("Licensed under the Apache License, Version 2.0.", "apache,apache-2.0"),
    ("GNU General Public License, version 3 or any later version.", "gpl,gpl-3-or-later"),
    ("under CC BY-NC 4.0.", "cc-by,cc-by-nc-4.0"),
    ("SPDX-License-Identifier: MPL-2.0", "mpl-2.0"),
    ("3-clause BSD license. All rights reserved", "bsd-3-clause,proprietary"),
    ("GNU Lesser General Public License", "lgpl"),
    ("SPDX-License-Identifier: CC-BY-SA-4.0", "cc-by,cc-by-sa-4.0"),
    ("https://creativecommons.org/licenses/by-nc/4.0/", "cc-by-nc-4.0"),
])
def test_longest_signature_wins(spark, text, labels):
    docs = spark.createDataFrame([(1, text)] * 2, "doc_id long, text string")
    assert [r.labels for r in licences.scanned(docs).collect()] == [labels] * 2
    assert len(licences.rules()) > 200


@pytest.mark.parametrize("name", ["GPL-2.0-or-later", "LGPL-2.1-or-later", "MIT", "ISC", "Apache-2.0", "BSD-3-Clause", "MPL-2.0", "GPL-3.0-only"])
def test_identifier_lines_name_their_licence(spark, name):
    docs = spark.createDataFrame([(1, f"# SPDX-License-Identifier: {name}\nimport os")], "doc_id long, text string")
    assert [r.labels for r in licences.scanned(docs).collect()] == [name.lower().removesuffix("-only")]


def test_only_detections_that_stay_suppress_others(spark):
    # Made-up detections: each crosses the next. The first beats the second, which then can't drop the third.
    rows = [(1, 0, 10, 0, "a"), (1, 8, 20, 1, "b"), (1, 18, 30, 2, "c"), (1, 40, 50, 9, "d"), (1, 42, 48, 0, "inside"), (2, None, None, None, None)]
    found = spark.createDataFrame(rows, "row long, start int, end int, priority int, label string").selectExpr(
        "*", "1.0D as confidence", "row as doc_id", "0L as n_words", "0L as n_base", "0L as first_word", "0L as last_word", "array('') as base")
    kept = {}
    for r in licences.resolved(found).collect():
        kept.setdefault(r.row, []).extend(k.label for k in r.kept if k.label)
    assert {row: sorted(labels) for row, labels in kept.items()} == {1: ["a", "c", "d"], 2: []}


def test_keywords_tell_something():
    assert min(len(keyword.strip()) for _, keyword, _, _ in licences.rules()) >= 2


def matches(pattern):
    """Texts that match a rule's pattern: every choice of its innermost groups, optional parts left out or kept."""
    pattern = pattern.replace("[cs]", "s").replace("[a-z]+", "what").replace(r"\(?", "").replace(r"\)?", "")
    group = re.search(r"\(\?:([^()]*)\)(\??)", pattern)
    if group:
        choices = group[1].split("|")
        choices = [choices[0], ""] if group[2] else choices
        return {m for c in choices for m in matches(pattern[: group.start()] + c + pattern[group.end() :])}
    return {pattern.replace(" ?", " "), pattern.replace(" ?", "")}


def test_every_rule_applies_to_a_text_that_holds_nothing_else(spark):
    cases = []
    for label, _, pattern, _ in licences.rules():
        found = sorted(matches(pattern), key=lambda m: (len(m), m))
        cases += [(label, m.replace(" ", gap)) for m, gap in product({*found[:4], found[-1]}, (" ", "-\n"))]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(cases)], "doc_id long, text string")
    got = {(r.doc_id, r.label) for r in licences.detected(docs).select("doc_id", "label").collect()}
    assert [case for i, case in enumerate(cases) if (i, case[0]) not in got] == []


@pytest.mark.parametrize("text,labels", [
    ("Released under Apache 2.0", "apache-2.0"),
    ("MPL 2.0", "mpl-2.0"),
    ("Creative Commons Attribution 4.0", "cc-by-4.0"),
    ("All rights\nreserved", "proprietary"),
    ("Expat License", "mit"),
])
def test_short_notices_are_found(spark, text, labels):
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert [r.labels for r in licences.scanned(docs).collect()] == [labels]
