"""Ranked search against a plain scoring of every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from starframe.llm import ranked_search
from starframe.llm.ranked_search import best_documents, ranked_documents


def terms(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def by_hand(docs, items, best=10):
    """Scores in Python's whole numbers, straight from the formula."""
    said = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, total = sum(bool(c) for _, c in said), sum(sum(c.values()) for _, c in said)
    found = set()
    for item in {i for i, _ in items}:
        scores = []
        for doc, counts in said:
            n, score = sum(counts.values()), 0
            for term in {w for i, t in items if i == item for w in terms(t)} & set(counts):
                df = sum(term in c for _, c in said)
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                score += weight * (10**9 * counts[term] // (1000 * counts[term] + 8 * (100 - 90 + 90 * n * n_docs // total)))
            if score > 0:
                scores.append((-score, doc))
        found |= {(item, rank + 1, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:best])}
    return found


@pytest.mark.parametrize("at_once", [1_000_000, 20])
def test_ranks_match_a_plain_scoring(spark, monkeypatch, at_once):
    monkeypatch.setattr(ranked_search, "TERMS_AT_ONCE", at_once)
    draw = random.Random(5)
    vocabulary = ["The", "of", "été", "İx", "x1", *(f"w{i}" for i in range(60))]
    weights = [60, 40, 20, 5, 5, *(60 / (i + 1) for i in range(60))]
    texts = ["-".join(draw.choices(vocabulary, weights, k=draw.choice([0, 1, 3, 20, 200]))) for _ in range(300)]
    texts += [texts[7]] * 30 + [None, "", " - ", "the " * 50_000]
    docs = [(1_000 - i, t) for i, t in enumerate(texts)]
    items = [(i, " ".join(draw.choices(vocabulary, weights, k=12))) for i in range(12)]
    items += [(20, "the"), (21, "nowhere"), (22, None), (23, ""), (3, "w50 w51"), (3, "w50 w51")]
    rows = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, score int").repartition(5)
    got = ranked_documents(rows, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == by_hand(docs, items)


def test_no_documents_or_items(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_documents(docs.limit(0), items).count() == ranked_documents(docs, items.limit(0)).count() == 0
    assert ranked_documents(docs.selectExpr("doc_id", "CAST(NULL AS string) AS text"), items).count() == 0


def test_early_end_keeps_members_ties_and_scores():
    draw = np.random.default_rng(3)
    for _ in range(300):
        n, lists, total = 40, [], np.zeros(40, np.int64)
        for _ in range(draw.integers(0, 6)):
            docs = draw.permutation(n)[:draw.integers(1, n)]
            impacts = -np.sort(-draw.integers(1, draw.choice([3, 50, 10_000]), len(docs)))
            total[docs] += impacts
            lists.append((docs, impacts))
        want = sorted((-s, i) for i, s in enumerate(total.tolist()) if s)[:5]
        at, score = best_documents(lists, n, 5)
        assert [(-s, i) for i, s in zip(at.tolist(), score.tolist())] == want
