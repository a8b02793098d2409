"""Licence phrases against a plain word-by-word search, and licence expressions by hand."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from starframe.llm.licences import FREEDOM, NOTICES, TITLES, evaluated, licences, licences_column


def by_hand(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, label) for phrase, label in TITLES.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    at = [i for i, _ in places]
    return len(words), len(at), min(at, default=None), max(at, default=None), sorted({label for _, label in places})


def test_titles_match_a_word_by_word_search():
    draw = random.Random(2)
    parts = ["MIT", "License", "mit", "license", "CC", "BY", "GNU", "general", "public", "apache", "İ", "K", "été", "x"]
    for _ in range(3_000):
        text = "".join(draw.choice(parts) + draw.choice([" ", "-", ", ", "\n", " ", ""]) for _ in range(draw.randint(0, 12)))
        assert licences(text)[:5] == by_hand(text), text
    for text in (None, "", " \n", "MIT License " * 50_000, "x" * 100_000):
        assert licences(text)[:5] == by_hand(text)


@pytest.mark.parametrize("expression, freedom, labels", [
    ("mit", 0.9, {"mit"}),
    ("gpl-2.0-only or mit", 0.9, {"gpl", "mit"}),
    ("gpl-2.0-only and mit", 0.3, {"gpl", "mit"}),
    ("gpl-2.0 with classpath-exception-2.0", 0.65, {"gpl"}),
    ("mit or gpl-3.0 and agpl-3.0", 0.9, {"mit", "gpl", "agpl"}),
    ("(mit or gpl-3.0) and agpl-3.0", 0.2, {"mit", "gpl", "agpl"}),
    ("((mit)) or", 0.9, {"mit"}),
    ("(mit and (gpl", 0.3, {"mit", "gpl"}),
    ("mit) and gpl", 0.9, {"mit"}),
    ("mit\nand gpl", 0.9, {"mit"}),
    ("homegrown-1.0 or apache-2.0", 0.8, {"apache"}),
    ("homegrown-1.0", None, set()),
    ("", None, set()),
    ("and mit", None, set()),
    ("( (", None, set()),
])
def test_expressions(expression, freedom, labels):
    assert evaluated(expression) == (freedom, labels)


def test_every_label_has_a_freedom():
    assert set(TITLES.values()) | set(NOTICES.values()) <= set(FREEDOM)


def test_all_statements_of_a_text_hold():
    text = "# SPDX-License-Identifier: (Apache-2.0 OR GPL-2.0-only)\nCopyright X. All rights reserved."
    found = licences(text)
    assert (found.labels, found.title_labels, found.freedom) == (["apache", "gpl", "reserved"], [], 0.0)
    assert licences(text.split("\n")[0]).freedom == 0.8
    assert licences('{"license": "MIT"}').labels == ["mit"]


def test_every_row_has_a_result(spark):
    rows = [(1, "MIT License", "a"), (1, "MIT License", "a"), (None, None, None), (2, "", "b")]
    df = spark.createDataFrame(rows, "doc_id long, text string, labels string")
    got = df.select("doc_id", licences_column(F.col("text")).alias("f")).select("doc_id", "f.*").collect()
    assert sorted((r.doc_id or 0, r.n_titles, r.first_word) for r in got if r.n_titles) == [(1, 1, 0)] * 2
    assert sum(r.n_words == 0 and r.last_word is None and r.labels == [] for r in got) == 2
    assert df.limit(0).select(licences_column(F.col("text"))).count() == 0
