"""Licences that texts name, and how freely those let the text be reused.

An Aho-Corasick automaton finds the phrases of licence notices in the words of
a text, another the tags that announce a licence expression, such as
``SPDX-License-Identifier:``. A shunting-yard parser reads the expression behind
a tag and evaluates it: of licences joined by ``or`` the reader may choose the
freest, of those joined by ``and`` the strictest holds, and an exception joined
by ``with`` relaxes its licence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from starframe.llm.words import words

#: Phrases that name a licence by its title, and the licence's label.
TITLES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Titles of further licences and sentences that only stand in the text of one.
NOTICES = {
    "gnu affero general public license": "agpl",
    "gnu lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "isc license": "isc",
    "creative commons attribution": "cc-by",
    "creative commons zero": "cc0",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "released into the public domain": "public-domain",
    "all rights reserved": "reserved",
}
#: How freely each licence lets a text be reused: 1 without conditions, 0 not at all.
FREEDOM = {
    "public-domain": 1.0, "cc0": 1.0, "unlicense": 1.0, "mit": 0.9, "isc": 0.9, "bsd": 0.9, "apache": 0.8, "cc-by": 0.8,
    "mpl": 0.6, "epl": 0.6, "lgpl": 0.5, "cc-by-sa": 0.4, "gpl": 0.3, "agpl": 0.2, "cc-by-nc": 0.1, "reserved": 0.0,
}
#: What announces a licence expression, in lower case.
TAGS = ["spdx-license-identifier:", "license-expression:", "license:", "licence:", '"license":']
PRECEDENCE = {"or": 1, "and": 2, "with": 3}
TOKEN = re.compile(r"""[ \t"']*([()]|[a-z0-9][a-z0-9.+-]*)""")


class Licences(NamedTuple):
    """``n_words`` of the text; places of titles, with the first word of the first and the last; labels; freedom."""

    n_words: int
    n_titles: int
    first_word: int | None
    last_word: int | None
    title_labels: list[str]
    labels: list[str]
    freedom: float


def licences(text: str | None) -> Licences:
    """What a text says about its licence.

    Words are runs of letters, digits and non-ASCII characters; only A-Z are
    lower-cased. Null counts as empty. Where several statements stand in one
    text, all hold: ``freedom`` is the strictest one's, 0 if there is none.
    """
    said = words(text)
    # A byte a character: all that is searched for is ASCII.
    line = (b" " + b" ".join(said) + b" ").decode("latin-1")
    starts, titles, labels, freedom = [], set(), set(), []
    for end, (phrase, label) in _phrases().iter(line):
        labels.add(label)
        freedom.append(FREEDOM[label])
        if phrase in TITLES:
            titles.add(label)
            starts.append(end - len(phrase) - 1)
    lowered = (text or "").encode("utf-8", "surrogatepass").lower().decode("latin-1")
    for end, _ in _tags().iter(lowered):
        free, named = evaluated(lowered, end + 1)
        labels |= named
        freedom += [] if free is None else [free]
    first, last = (line.count(" ", 0, at) for at in (min(starts), max(starts))) if starts else (None, None)
    return Licences(len(said), len(starts), first, last, sorted(titles), sorted(labels), min(freedom, default=0.0))


@cache
def _phrases() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase, label in (TITLES | NOTICES).items():
        found.add_word(f" {phrase} ", (phrase, label))
    found.make_automaton()
    return found


@cache
def _tags() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for tag in TAGS:
        found.add_word(tag, tag)
    found.make_automaton()
    return found


def evaluated(text: str, at: int = 0) -> tuple[float | None, set[str]]:
    """Freedom and labels of the licence expression that starts at ``at`` in lower-case ``text``.

    The expression ends where its grammar does, at the end of the line at the
    latest. Unknown licences decide nothing; an expression of them alone, or
    none at all, has no freedom. A last operator without a licence, and
    brackets left open, don't count.
    """
    values: list[tuple[float | None, set[str]]] = []
    waiting: list[str] = []
    depth, operand = 0, True

    def apply() -> None:
        operator, (right, more), (left, labels) = waiting.pop(), values.pop(), values.pop()
        if operator == "with":
            values.append((None if left is None else (1 + left) / 2, labels))
            return
        known = [free for free in (left, right) if free is not None]
        values.append(((max if operator == "or" else min)(known, default=None), labels | more))

    while found := TOKEN.match(text, at):
        token = found[1]
        if operand and token == "(":
            waiting.append(token)
            depth += 1
        elif operand and token != ")" and token not in PRECEDENCE:
            label = _label(token)
            values.append((FREEDOM.get(label), {label} if label else set()))
            operand = False
        elif not operand and token in PRECEDENCE:
            while waiting and PRECEDENCE.get(waiting[-1], 0) >= PRECEDENCE[token]:
                apply()
            waiting.append(token)
            operand = True
        elif not operand and token == ")" and depth:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
            depth -= 1
        else:
            break
        at = found.end()
    while operand and waiting:
        operand = waiting.pop() == "("
    while waiting:
        if waiting[-1] == "(":
            waiting.pop()
        else:
            apply()
    return values[0] if values else (None, set())


def _label(identifier: str) -> str | None:
    """The label of a licence identifier: that of its longest part that is one, as in ``gpl-2.0-only``."""
    while identifier and identifier not in FREEDOM:
        identifier = identifier.rpartition("-")[0]
    return identifier or None


def licences_column(text: Column) -> Column:
    """``licences`` of a text column, as a struct; one for every row, whatever the text."""

    @F.pandas_udf("n_words long, n_titles long, first_word long, last_word long, title_labels array<string>, "
                  "labels array<string>, freedom double")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = pd.DataFrame([licences(t) for t in texts], columns=Licences._fields)
            yield found.astype({"first_word": "Int64", "last_word": "Int64"})

    return of(text)
