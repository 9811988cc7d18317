"""Repeated substrings against a plain version, on made-up texts."""

import re

import numpy as np
import pytest

from boxscore.llm import substrings
from boxscore.llm.substrings import without_repeated_substrings


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force(rows):
    first = {}
    for doc, text in rows:
        own = words(text)
        for i in range(len(own) - 49):
            key = tuple(own[i:i + 50])
            first[key] = min(first.get(key, doc), doc)
    out = []
    for doc, text in rows:
        own = words(text)
        gone = {j for i in range(len(own) - 49) if first[tuple(own[i:i + 50])] < doc for j in range(i, i + 50)}
        out.append((doc, len(own), len(gone), [w for j, w in enumerate(own) if j not in gone]))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    vocabulary = [f"w{i}" for i in range(500)] + ["é x", "日本", " ", "A", "a"]
    pieces = [list(rng.choice(vocabulary, n)) for n in (49, 50, 51, 60, 90, 200, 700)]
    out = []
    for doc in range(150):
        text = []
        for _ in range(int(rng.integers(1, 5))):
            piece = pieces[rng.integers(len(pieces))]
            begin = int(rng.integers(0, 12)) if rng.random() < 0.5 else 0
            text += piece[begin:len(piece) - (int(rng.integers(0, 12)) if rng.random() < 0.5 else 0)]
            if rng.random() < 0.6:
                text += list(rng.choice(vocabulary, int(rng.integers(1, 40))))
            if rng.random() < 0.2:
                text[rng.integers(len(text))] = "changed"
        out.append((doc, str(rng.choice([" ", "\n", " \t "])).join(text)))
    same = " ".join(["again"] * 120)
    copies = [(1000 + i, out[5][1]) for i in range(300)]
    return out + copies + [(2000, same), (2001, same + " end"), (2002, None), (2003, ""), (2004, " \n"), (2005, out[9][1]), (2005, out[9][1]), (2005, out[11][1])]


def test_results_equal_brute_force(spark, rows):
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, n_words string, begin int")
    out = without_repeated_substrings(spark, table)
    assert out.columns == ["doc_id", "text", "begin", "n_words", "n_removed"]
    found = out.collect()
    assert sorted((r.doc_id, r.n_words, r.n_removed, words(r.text)) for r in found) == brute_force(rows)
    assert {r.text for r in found if r.doc_id == 2002} == {None} and {r.text for r in found if r.doc_id == 2004} == {" \n"}


def test_missing_ids_and_no_rows(spark):
    text = " ".join(map(str, range(80)))
    table = spark.createDataFrame([(None, text), (3, text), (4, text)], "doc_id long, text string")
    assert {r.doc_id: (r.n_words, r.n_removed) for r in without_repeated_substrings(spark, table).collect()} == {None: (80, 0), 3: (80, 0), 4: (80, 80)}
    assert without_repeated_substrings(spark, table.limit(0)).count() == 0


def test_long_texts_are_read_in_parts(monkeypatch):
    text = "één  two\nthree ".encode() * 20
    whole = substrings.words_of(text)
    monkeypatch.setattr(substrings, "_TEXT_PART", 7)
    parts = substrings.words_of(text)
    assert all(np.array_equal(a, b) for a, b in zip(whole, parts)) and len(set(whole[1].tolist())) == 3
