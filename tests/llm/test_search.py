"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from royalty_mart.llm import search

DOC, ITEM = "doc_id long, text string, n string, terms string", "item_id long, text string"


def slow_terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def slow_search(docs, items, top):
    counts = [Counter(slow_terms(t)) for _, t in docs]
    n_docs, n_words = sum(map(bool, counts)), sum(c.total() for c in counts)
    held = Counter(t for c in counts for t in c)
    rows = []
    for item_id, text in items:
        scores = []
        for (doc_id, _), c in zip(docs, counts):
            m = 50 + 50 * c.total() * n_docs // max(1, n_words)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in set(slow_terms(text)))
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        rows += [(item_id, i, doc_id, -s) for i, (s, _, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return rows


# Made up for the test.
ODD = [(1, None), (2, ""), (3, " .,-"), (4, "Été ÉTÉ 日本 été"), (None, "été w1 w2"), (None, "été w1 w2"), (5, "x" * 5000), (6, "w1 " * 40_000), (6, "another text of one id w2")]


@pytest.mark.parametrize("blocks", [False, True])
def test_results_equal_those_of_scoring_everything(spark, monkeypatch, blocks):
    rng = random.Random(3)

    def word():
        return f"w{int(rng.paretovariate(0.6)) % 900}"

    docs = ODD + [(i, " ".join(word() for _ in range(rng.randrange(1, 60)))) for i in range(10, 900)]
    docs += [(i, docs[20][1]) for i in range(1000, 1100)]  # a large group of copies
    items = [(i, " ".join(word() for _ in range(12))) for i in range(12)] + [(20 + i, docs[20 + i][1]) for i in range(8)]
    items += [(50, None), (51, "?!"), (52, "Été"), (52, "unheard"), (53, "w1 w1 W1"), (None, "w2")]
    if blocks:
        monkeypatch.setattr(search, "QUERY_BLOCK", 7)
    got = search.best_documents(spark.createDataFrame([(*d, "x", "x") for d in docs], DOC).repartition(3), spark.createDataFrame(items, ITEM), top=20)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(slow_search(docs, items, 20), key=str)


def test_balls_without_better_documents_stay_closed():
    """Many slightly different copies of 40 texts: a query opens the copies of one text and finds the best."""
    rng = np.random.default_rng(5)
    names = rng.permutation(800).reshape(40, 20)
    rows = [np.append(rng.choice(names[i % 40, :12], 11, replace=False), rng.choice(names[i % 40, 12:])) for i in range(8000)]
    terms = np.concatenate(rows)
    vectors = search.Vectors(terms, rng.integers(900, 1100, len(terms)), np.arange(len(rows)) * 12)
    asked = names[7, :12]
    tree = search.BallTree(vectors, search.Queries(asked, np.array([0]), np.array([12])), 800)
    scores = np.array([vectors.values[12 * i:12 * i + 12][np.isin(r, asked)].sum() for i, r in enumerate(rows)])
    empty = search.Best(np.zeros(0, np.int64), np.zeros(0, np.int64))
    found = search.search(tree, np.arange(len(rows)), 0, empty, 10)
    want = np.lexsort((np.arange(len(rows)), -scores))[:10]
    assert found.ids.tolist() == want.tolist() and found.scores.tolist() == scores[want].tolist()
    opened = sum(len(rows) for rows, _ in tree.leaves(0, [int(found.scores[-1])]))
    assert opened < len(rows) / 10


def test_empty_tables_give_no_rows(spark):
    docs, items = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], ITEM)
    assert search.best_documents(docs, items.limit(0)).count() == 0
    assert search.best_documents(docs.limit(0), items).count() == 0
