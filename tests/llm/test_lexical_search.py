"""Ranked search against a score of every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from activity_metrics.llm import lexical_search as L

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _plain(docs, items, k):
    docs = [(i, Counter(_terms(t))) for i, t in docs if i is not None and _terms(t)]
    n, length = len(docs), sum(sum(c.values()) for _, c in docs)
    found, queries = set(), {}
    for item, text in items:
        if item is not None:
            queries.setdefault(item, set()).update(_terms(text))
    for item, terms in queries.items():
        weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in c for _, c in docs) + 1))) for t in terms}
        scores = []
        for i, counts in docs:
            m = 50 + 50 * sum(counts.values()) * n // length
            score = sum(w * (1_000_000_000 * counts[t] // (1000 * counts[t] + 20 * m)) for t, w in weight.items() if counts[t])
            scores += [(-score, i)] if score else []
        found |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)}
    return found


@pytest.mark.parametrize("leaf,docs_in_tree,block", [(64, 8192, 2_000_000), (2, 40, 300)])
def test_lists_match_plain_scores(spark, monkeypatch, leaf, docs_in_tree, block):
    for name, value in (("LEAF", leaf), ("TREE_DOCS", docs_in_tree), ("BLOCK_CHARACTERS", block)):
        monkeypatch.setattr(L, name, value)
    rnd = random.Random(leaf)
    word = lambda: f"w{int(rnd.paretovariate(0.7)) % 300}"
    docs = [(i, " ".join(word() for _ in range(rnd.randint(1, 80)))) for i in range(600)]
    docs += [(i, docs[5][1]) for i in range(600, 700)]
    docs += [(1000, None), (1001, ""), (1002, "?!"), (1003, "W1,w2;\tW1 \u00c9t\u00e9"), (1004, "w3 " * 20_000), (None, "w1 w2"), (7, docs[7][1])]
    items = [(i, " ".join(word() for _ in range(12))) for i in range(20)]
    items += [(50, None), (51, "nowhere"), (52, "\u00c9t\u00e9 \u00e9t\u00e9"), (3, "w9 w9"), (None, "w1")]
    rnd.shuffle(docs)
    frame = spark.createDataFrame([(i, t, 1, 2) for i, t in docs], "doc_id long, text string, score int, item_id int").repartition(3)
    queries = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, doc_id int")
    found = {tuple(r) for r in L.ranked_documents(frame, queries, k=10).collect()}
    assert found == _plain(docs, items, 10)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert L.ranked_documents(docs.limit(0), items).count() == 0
    assert L.ranked_documents(docs, items.limit(0)).count() == 0
