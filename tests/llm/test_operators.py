"""Operators on small made-up tables with odd rows: nulls, empty texts,
repeated rows, extra columns whose names clash with results, no rows."""

import hashlib
import weakref

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from boxscore.llm import packing
from boxscore.llm.chat import format_chats, read_chats
from boxscore.llm.exact_dups import exact_duplicates
from boxscore.llm.line_dups import lines_of, without_repeated_lines
from boxscore.llm.mixing import mixed_documents, mixing_plan
from boxscore.llm.near_dups import near_duplicates, shingles, similar
from boxscore.llm.neighbours import nearest_neighbours
from boxscore.llm.packing import pack_documents
from boxscore.llm.scratch import Scratch
from boxscore.llm.token_files import read_token_files, write_token_files
from boxscore.llm.tokens import TextEncoder, default_tokenizer_path, drop_text_encoder, load_tokenizer, text_encoder
from boxscore.llm.toxicity import fit_toxicity, with_toxicity, word_buckets

SCHEMA = "doc_id long, text string, lang string, source string, kept string, size string"
WORDS = [f"word{i}" for i in range(60)]
PASSAGE = "one more line\nof a passage\nthat repeats here"
ROWS = [
    (1, " ".join(WORDS), "en", "a", "x", "y"),
    (2, " ".join(WORDS[:-2] + ["other", "end"]), "en", "a", "x", "y"),
    (3, " ".join(WORDS), "de", "b", None, None),
    (4, None, None, None, None, None),
    (5, "", "en", "b", "x", "y"),
    (6, f"first\n{PASSAGE}", "en", "c", "x", "y"),
    (7, f"{PASSAGE}\nlast", "en", None, "x", "y"),
    (7, f"{PASSAGE}\nlast", "en", None, "x", "y"),
    (None, "no id", "en", "a", "x", "y"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer(default_tokenizer_path())


def test_near_duplicates(spark, docs):
    rows = near_duplicates(spark, docs).collect()
    assert len(rows) == len(ROWS)
    group = {r.doc_id: r.component_id for r in rows}
    assert group == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, None: None}
    assert {r.doc_id for r in rows if r.kept} == {1, 4, 5, 6, 7, None}
    assert near_duplicates(spark, docs.limit(0)).count() == 0


def test_near_duplicates_around_one_text_equal_brute_force(spark):
    # Made-up copies of one text: so many, and so far apart, that several
    # blocks of them are compared after the links to the centre.
    rng = np.random.default_rng(7)
    rows = []
    for i in range(400):
        words = [f"w{j}" for j in range(300)]
        for at in rng.integers(0, 300, int(rng.integers(2, 20))):
            words[at] = f"new{rng.integers(0, 40)}"
        rows.append((i, " ".join(words)))
    sets = [shingles(text) for _, text in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if group[a] != group[b] and similar(sets[a], sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert 1 < len(set(group)) < len(rows)
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(group))


def test_similarity_is_exact_at_the_limit():
    a, b = np.arange(7, dtype=np.uint64), np.arange(1, 8, dtype=np.uint64)
    assert similar(a, b) and not similar(a[:6], b[:6])  # 6 of 8, then 5 of 7
    assert len(shingles("A b")) == 1 and np.array_equal(shingles("A b"), shingles("a\tB")) and not len(shingles(" \n"))


@pytest.mark.parametrize("limits", [{}, {"split_rows": 1, "trie_bytes": 300}])
def test_exact_duplicates(spark, docs, limits):
    rows = exact_duplicates(spark, docs, "largest", **limits).collect()
    assert len(rows) == len(ROWS)
    found = {(r.doc_id, r.keep_id, r.group_size) for r in rows}
    assert {(1, 3, 2), (3, 3, 2), (4, 5, 2), (5, 5, 2), (7, 7, 2), (None, None, 1)} <= found
    assert sorted(str(r.doc_id) for r in rows if r.kept) == ["2", "3", "5", "6", "7", "None"]
    assert {r.text_sha256 for r in rows if r.doc_id == 4} == {hashlib.sha256(b"").hexdigest()}
    assert exact_duplicates(spark, docs.limit(0), **limits).count() == 0


def test_repeated_lines(spark, docs):
    out = without_repeated_lines(spark, docs)
    assert set(docs.columns) <= set(out.columns)
    texts = {r.doc_id: r.text for r in out.collect()}
    assert texts[6] == f"first\n{PASSAGE}" and texts[7] == "last" and texts[4] is None and texts[5] == ""
    assert texts[3] == "" and texts[1] == " ".join(WORDS)
    assert "".join(lines_of(" a\n\n b  c \n")) == " a\n\n b  c \n"


def test_passages_repeat_at_any_place_in_a_line(spark):
    # Made-up words: 51 in a row stand on two long lines, each time after
    # another number of words.
    passage = [f"shared{i}" for i in range(51)]
    rows = []
    for k in range(12):
        own = [f"own{k}x{i}" for i in range(60)]
        rows.append((k, " ".join(own[:20 + k] + passage + own[20 + k:])))
    texts = dict(without_repeated_lines(spark, spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "text").collect())
    assert texts[0] == rows[0][1]
    for k in range(1, 12):
        words = texts[k].split(" ")
        assert [x for x in words if x.startswith("own")] == [f"own{k}x{i}" for i in range(60)]
        assert len(words) - 60 <= 22


def test_mixing(spark, docs):
    plan = mixing_plan(spark, docs)
    rows = plan.collect()
    assert len(rows) == len(ROWS) and all(0 <= r["copies"] <= 3 for r in rows)
    targets = {(r.source_size, r.target) for r in rows}
    assert abs(sum(t for _, t in targets) - sum(s for s, _ in targets)) < 1e-6
    assert all(t <= 3 * s + 1e-6 for s, t in targets)
    assert sorted(map(str, plan.collect())) == sorted(map(str, rows))
    mixed = mixed_documents(spark, docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r["copies"] for r in rows)
    assert mixed_documents(spark, docs.limit(0)).count() == 0


def test_mixing_is_the_same_on_any_cluster(spark):
    docs = spark.range(600).selectExpr("id AS doc_id", "repeat('word ', CAST(id % 37 AS INT)) AS text", "concat('s', id % 4) AS source")
    name = "spark.sql.shuffle.partitions"
    before, plans = spark.conf.get(name), []
    try:
        for partitions in ("3", "16"):
            spark.conf.set(name, partitions)
            plans.append(sorted(map(tuple, mixing_plan(spark, docs).collect())))
    finally:
        spark.conf.set(name, before)
    assert plans[0] == plans[1] and len(plans[0]) == 600


def test_words_get_the_ids_that_whole_texts_get(tokenizer):
    texts = ["One two, ONE. it's x|y | a.b, Straße ÀÉÎ\u0130 œuvre naïve. e\u0301te\u0301 ª µ 12 ...", "\t a\r\n\u00a0b ,", "so?! naïve$$$ One.,; ### a&&b** 'tis, it's... %%%", "東京 and more,", ""]
    encoder = TextEncoder(tokenizer)
    for _ in range(2):
        for text, ids in zip(texts, encoder.encode(texts)):
            assert np.frombuffer(ids, "<u4").tolist() == encoder._ids(text)


def test_packing_and_token_files(spark, docs, tokenizer, tmp_path):
    encoder = TextEncoder(tokenizer)
    want = sorted(next(encoder.encode([r[1] or ""])) + b"\1\0\0\0" for r in ROWS)
    pieces = pack_documents(spark, docs, tokenizer, window=16).toPandas()
    full = pieces.groupby("sequence_id").length.sum()
    assert pieces.length.sum() == sum(map(len, want)) // 4 and full.max() <= 16
    # Pieces in order are whole documents, each from its first id to its last.
    ordered, rebuilt = pieces.sort_values(["sequence_id", "offset"]), []
    for start, ids in zip(ordered.start, ordered.ids):
        if start == 0:
            rebuilt.append(b"")
        assert start == len(rebuilt[-1]) // 4
        rebuilt[-1] += ids
    assert sorted(rebuilt) == want
    write_token_files(docs, str(tmp_path / "tokens"), tokenizer, segment_ids=20)
    rows = read_token_files(spark, str(tmp_path / "tokens")).orderBy("start").collect()
    assert sorted(bytes(r.ids) for r in rows) == want
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows[:-1])]).tolist()
    assert [r.doc_id for r in rows] == [None, 1, 2, 3, 4, 5, 6, 7, 7]


def test_packing_holds_one_shard_and_no_encoder(tokenizer, monkeypatch):
    encoder = weakref.ref(text_encoder(tokenizer))
    drop_text_encoder()
    assert encoder() is None and text_encoder(tokenizer).vocabulary > 0
    monkeypatch.setattr(packing, "SHARD_DOCS", 3)
    kind, earlier = packing.id_type(49_408), []
    assert kind.itemsize == 2 and packing.id_type((1 << 16) + 1).itemsize == 4
    batch = pa.RecordBatch.from_arrays([pa.array(range(8)), pa.array([np.arange(i + 1, dtype=kind).tobytes() for i in range(8)])], names=["doc_id", "ids"])
    for doc_ids, data in packing.shards(iter([batch]), kind):
        assert [len(x) - 1 for x in data] == doc_ids and not any(x() is not None for x in earlier)
        earlier += map(weakref.ref, data)
        del data
    assert len(earlier) == 8


def test_related_documents_from_far_apart_share_a_sequence(spark, tokenizer):
    # Made-up texts: each of the second half has nearly the words of one in
    # the first half.
    rng = np.random.default_rng(3)
    first = [["".join(x) for x in rng.choice(list("abcdefghijklmnopqrstuvwxyz"), (40, 5))] for _ in range(64)]
    texts = [" ".join(x) for x in first] + [" ".join(x[:-1]) for x in first]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartitionByRange(8, "doc_id")
    pieces = pack_documents(spark, table, tokenizer, window=512).toPandas()
    assert pieces.length.sum() == pieces.drop_duplicates("doc_id").doc_tokens.sum()
    sequences = pieces.groupby("doc_id").sequence_id.agg(set)
    assert sum(bool(sequences[i] & sequences[i + 64]) for i in range(64)) >= 56


def test_neighbours(spark):
    random = np.random.default_rng(0).normal(size=(300, 8))
    rows = [(i, x) for i, x in enumerate(random.tolist())] + [(300, None), (301, [0.0] * 8), (302, [float("nan")] * 8), (303, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(spark, table, table.where("vec_id % 100 = 0"), k=5, sample=100).toPandas()
    assert len(found) == 15
    hits = sum(len(set(np.argsort(((random - random[q]) ** 2).sum(1))[1:6]) & set(found[found.query_id == q].vec_id)) for q in (0, 100, 200))
    assert hits >= 13
    assert nearest_neighbours(spark, table.limit(0), table).count() == 0


def test_chats(spark):
    # Made-up turns, some of which imitate the format's own marks.
    turns = [(1, 0, "system", "be kind"), (1, 1, "user", "<turn>x\\l</turn>"), (1, 2, "assistant", "a\\b < c"), (1, 3, "user", "w " * 40),
             (1, 4, "assistant", "last"), (2, None, None, None), (2, 0, "assistant", None)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = format_chats(table, budget=20, history=10)
    assert windows.where("conv_id = 1").count() > 1 and windows.agg({"n_context": "max"}).first()[0] > 0
    chats = {r.conv_id: r for r in read_chats(windows).collect()}
    assert [tuple(x) for x in chats[1].turns] == [(r, t) for c, _, r, t in turns if c == 1]
    assert chats[1].learned == "a\\b < clast" and [tuple(x) for x in chats[2].turns] == [("", ""), ("assistant", "")]


def test_toxicity_on_held_out_texts(spark):
    # Made-up texts; "grumble" stands for an insult.
    random = np.random.default_rng(1)
    rows = [(i, " ".join(random.choice(WORDS, 30)) + (" grumble" if i % 4 == 0 else ""), "en", int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = fit_toxicity(spark, table.drop("toxic"), table.where("doc_id < 300").select("doc_id", "toxic"))
    scored = with_toxicity(spark, table.withColumnRenamed("toxic", "label"), model).where("doc_id >= 300")
    assert scored.where("toxic = (label = 1)").count() >= 97
    assert fit_toxicity(spark, table, table.select("doc_id", "toxic").limit(0)).scores(["", "x"]).shape == (2,)


def test_toxicity_learns_from_every_labelled_text(spark):
    # Made-up texts.  Each word "pairN" stands in two texts; two texts are long.
    rows = [(i, "grumble " * (9000 if i < 2 else 1) + f"pair{i // 2}", "en", 1) for i in range(3400)] + [(-i, "fine words", "en", 0) for i in range(1, 100)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = fit_toxicity(spark, table.drop("toxic"), table.select("doc_id", "toxic"))
    pairs = word_buckets(" ".join(f"pair{i}" for i in range(1700)), {})
    assert set(pairs.tolist()) <= set(model.rows)


def test_long_texts_reach_python_in_small_batches(spark):
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows], pa.int64())], names=["n"])

    texts = spark.range(0, 40, 1, 1).select(F.repeat(F.lit("word "), 200_000).alias("text"))
    kept = Scratch(spark, "batches").keep(texts.mapInArrow(sizes, "n long"), "sizes").toPandas()
    assert kept.n.sum() == 40 and kept.n.max() <= 8
    assert spark.conf.get(name) == before
