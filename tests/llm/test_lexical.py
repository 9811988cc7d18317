"""Lexical search against a plain version, on made-up texts."""

import math
import re

import numpy as np
import pytest

from boxscore.llm import lexical
from boxscore.llm.lexical import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda x: x[0].lower(), t) for t in TERM.findall(text or "")]


def brute_force(docs, items, k):
    counted = [(i, terms(t)) for i, t in docs]
    counted = [(i, t) for i, t in counted if t]
    n_docs, n_words = len(counted), sum(len(t) for _, t in counted)
    out = []
    for item in dict.fromkeys(i for i, _ in items):
        scores = {i: 0 for i, _ in counted}
        for term in {x for i, t in items if i == item for x in terms(t)}:
            df = sum(term in t for _, t in counted)
            w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
            for i, t in counted:
                m, tf = 10 + 90 * len(t) * n_docs // n_words, t.count(term)
                scores[i] += w * (10**9 * tf // (1000 * tf + 8 * m))
        best = sorted((-s, i) for i, s in scores.items() if s > 0 and i is not None)[:k]
        out += [(item, r + 1, i, -s) for r, (s, i) in enumerate(best)]
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def tables():
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(80)] + ["É", "éa", "İx", "日本", "Ab-cD", "x_y", "5%"]
    odds = 1 / np.arange(1, len(words) + 1)

    def text(n):
        return " ".join(rng.choice(words, n, p=odds / odds.sum()))

    docs = [(i, text(int(rng.integers(0, 60)))) for i in range(300)]
    docs += [(300 + i, "same Words here") for i in range(30)] + [(400, None), (401, ""), (402, "-- !"), (403, text(5000))]
    items = [(i, text(8)) for i in range(20)] + [(20, "same words"), (21, None), (22, "nowhere"), (23, "w1"), (23, "w2 same")]
    return docs, items


@pytest.mark.parametrize("small", [False, True])
def test_results_equal_brute_force(spark, tables, monkeypatch, small):
    if small:  # many parts, tasks and blocks of queries
        for name, size in {"INDEX_POSTINGS": 200, "TASK_POSTINGS": 900, "BLOCK_TERMS": 60}.items():
            monkeypatch.setattr(lexical, name, size)
    docs, items = tables
    found = lexical_search(
        spark, spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string"),
        spark.createDataFrame([(*i, 7) for i in items], "item_id long, text string, rank int"), k=5)
    assert sorted(map(tuple, found.collect()), key=str) == brute_force(docs, items, 5)


def test_long_texts_are_counted_in_parts(monkeypatch):
    monkeypatch.setattr(lexical, "_TEXT_PART", 7)
    assert lexical.count_terms(b"One two-ONE " * 50 + b"end") == {b"one": 100, b"two": 50, b"end": 1}


def test_empty_tables_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "one two"), (1, "one"), (1, "one")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "One")], "item_id long, text string")
    assert [(r.item_id, r["rank"], r.doc_id) for r in lexical_search(spark, docs, items).collect()] == [(None, 1, 1), (None, 2, 1)]
    assert lexical_search(spark, docs.limit(0), items).count() == 0
    assert lexical_search(spark, docs, items.limit(0)).count() == 0
