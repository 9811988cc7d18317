"""Repeated word sequences, found in a compacted De Bruijn graph.

The edges of the graph are windows of 50 words, of which neighbours share 49.
Each window has a node of its own, its eight words in a row with the smallest
hash.  Neighbouring windows with the same node compact into one path, so a text
is a short list of paths instead of one edge for each word.  Joins then find
paths that an earlier document has too: all their windows repeat.  A path that
no earlier document has as a whole can still share windows with others of its
node, where texts part, begin or end; only the first document with such a path
gives its windows back to be compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxscore.llm.frequent_keys import join_by_frequency
from boxscore.llm.scratch import Scratch

WINDOW, NODE = 50, 8
_SPREAD = WINDOW - NODE + 1
_SPACE = b" \t\n\v\f\r"
_IN_WORD = np.array([x not in _SPACE for x in range(256)])
_BYTES = np.random.Generator(np.random.PCG64(1)).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_TEXT_PART = 1 << 20

PATHS = "doc_id long, text_id int, begin int, windows int, node long, path long"
WINDOWS = "doc_id long, text_id int, begin int, high long, low long"


class _Powers:
    """Powers of an odd number modulo 2 ** 64, and their inverses."""

    def __init__(self, base: int):
        self.bases = base, pow(base, -1, 1 << 64)
        self.powers = [np.ones(1, np.uint64)] * 2

    def first(self, n: int) -> list[np.ndarray]:
        if len(self.powers[0]) < n:
            size = 1 << n.bit_length()
            self.powers = [np.cumprod(np.concatenate([[np.uint64(1)], np.full(size, x, np.uint64)]), dtype=np.uint64) for x in self.bases]
        return [x[:n] for x in self.powers]


_POWERS = _Powers(_BASE)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def sequence_hashes(values: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of values[begin:end], the same wherever a sequence stands."""
    powers, inverses = _POWERS.first(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:-1], out=sums[1:])
    return _mixed((sums[ends] - sums[begins]) * inverses[begins])


def words_of(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of a UTF-8 text begins, and its hash."""
    begins, hashes, at = [], [], 0
    while at < len(text):
        end = at + _TEXT_PART
        while end < len(text) and text[end] not in _SPACE:
            end += 1
        letters = np.frombuffer(text, np.uint8, min(end, len(text)) - at, at)
        inside = np.zeros(len(letters) + 2, bool)
        inside[1:-1] = _IN_WORD[letters]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        begins.append(edges[::2] + at)
        hashes.append(sequence_hashes(_BYTES[letters], edges[::2], edges[1::2]))
        at = end
    return (np.concatenate(begins), np.concatenate(hashes)) if begins else (np.empty(0, np.int64), np.empty(0, np.uint64))


def paths_of(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The runs of a text's windows with the same node: the first window, the
    number of windows, and hashes of the node and of all their words."""
    if len(words) < WINDOW:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64)
    starts = np.arange(len(words) - NODE + 1)
    hashes = sequence_hashes(words, starts, starts + NODE)
    # The hash above, the place below: the smallest is also the leftmost.
    least, width = hashes & np.uint64(0xFFFFFFFF << 32) | starts.astype(np.uint64), 1
    while width < _SPREAD:
        step = min(width, _SPREAD - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    nodes = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    begins = np.flatnonzero(np.concatenate([[True], nodes[1:] != nodes[:-1]]))
    ends = np.append(begins[1:], len(nodes))
    return begins, ends - begins, hashes[nodes[begins]], sequence_hashes(words, begins, ends + WINDOW - 1)


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [x.split()[0] for x in PATHS.split(", ")]
    for batch in batches:
        found = [paths_of(words_of(text.as_py())[1]) for text in batch.column(2)]
        if not found:
            continue
        rows = pa.array(np.repeat(np.arange(len(found)), [len(x[0]) for x in found]))
        begins, windows, nodes, paths = (np.concatenate(x) for x in zip(*found))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(begins.astype(np.int32)), pa.array(windows.astype(np.int32)),
             pa.array(nodes.view(np.int64)), pa.array(paths.view(np.int64))], names=names)


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All windows of the paths that have to be compared."""
    names = [x.split()[0] for x in WINDOWS.split(", ")]
    for batch in batches:
        found = []
        for text, paths in zip(batch.column(2), batch.column(3).to_pylist()):
            _, words = words_of(text.as_py())
            begins = np.concatenate([np.arange(x["begin"], x["begin"] + x["windows"]) for x in paths])
            found.append((begins, *(sequence_hashes(x, begins, begins + WINDOW) for x in (words, _mixed(words + np.uint64(_BASE))))))
        if found:
            rows = pa.array(np.repeat(np.arange(len(found)), [len(x[0]) for x in found]))
            begins, high, low = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(begins.astype(np.int32)), pa.array(high.view(np.int64)),
                 pa.array(low.view(np.int64))], names=names)


def repeated_spans(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Spans of words (doc_id, text_id, begin, end) of all windows that an
    earlier document has too; ``docs`` has doc_id, text_id and text as binary."""
    scratch = Scratch(spark, "repeated-substrings")
    paths = scratch.keep(docs.mapInArrow(_paths, PATHS), "paths")
    nodes = paths.groupBy("node").agg(F.count("*").alias("n"), F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    nodes = scratch.keep(nodes.where("first < last").select("node", "n"), "nodes")
    shared = join_by_frequency(paths, nodes, "node", "n").select("doc_id", "text_id", "begin", "windows", "node", F.struct("node", "path").alias("path"))
    shared = scratch.keep(shared, "shared")
    scratch.free_shuffles()
    owners = shared.groupBy("node", "path").agg(F.count("*").alias("n"), F.min("doc_id").alias("first_doc"), F.min(F.struct("doc_id", "text_id", "begin", "windows")).alias("first"))
    owners = scratch.keep(owners, "owners")

    # Paths that an earlier document has as a whole.
    copies = join_by_frequency(shared, owners.where("n > 1").select("path", "n", "first_doc"), "path", "n")
    copies = scratch.keep(copies.drop("path"), "copies")
    whole = copies.where("first_doc < doc_id").select("doc_id", "text_id", "begin", (F.col("begin") + F.col("windows") + WINDOW - 1).alias("end"))

    # Windows of different paths with the same node, wherever their first document has them.
    parting = owners.groupBy("node").agg(F.count("*").alias("n"), F.min("first_doc").alias("low"), F.max("first_doc").alias("high"))
    parting = scratch.keep(parting.where("low < high").select("node", "n"), "parting")
    place = ["node", "doc_id", "text_id", "begin", "windows"]
    compared = copies.where("first_doc = doc_id").select(place).unionAll(owners.where("n = 1").select("node", "first.*"))
    compared = join_by_frequency(compared, parting, "node", "n")
    compared = compared.groupBy("doc_id", "text_id").agg(F.collect_list(F.struct("begin", "windows")).alias("paths"))
    windows = docs.join(compared, ["doc_id", "text_id"]).select("doc_id", "text_id", "text", "paths").mapInArrow(_windows, WINDOWS)
    windows = scratch.keep(windows, "windows").withColumn("key", F.struct("high", "low"))
    scratch.free_shuffles()
    first = windows.groupBy("key").agg(F.count("*").alias("n"), F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
    first = scratch.keep(first.where("first_doc < last_doc").drop("last_doc"), "first-windows")
    later = join_by_frequency(windows.drop("high", "low"), first, "key", "n").where("first_doc < doc_id")
    return whole.unionAll(later.select("doc_id", "text_id", "begin", (F.col("begin") + WINDOW).alias("end")))


def without_words(text: bytes, spans: list[dict]) -> tuple[bytes, int, int]:
    """The text without the words of its spans and the white space after them,
    its number of words, and how many of these went."""
    begins, _ = words_of(text)
    change = np.zeros(len(begins) + 1, np.int64)
    np.add.at(change, [x["begin"] for x in spans], 1)
    np.add.at(change, [x["end"] for x in spans], -1)
    removed = np.cumsum(change[:-1]) > 0
    edges = np.flatnonzero(np.diff(np.concatenate([[False], removed, [False]]).astype(np.int8)))
    kept, at, places = [], 0, np.append(begins, len(text)).tolist()
    for begin, end in edges.reshape(-1, 2).tolist():
        kept.append(text[at:places[begin]])
        at = places[end]
    return b"".join([*kept, text[at:]]), len(begins), int(removed.sum())


def without_repeated_substrings(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` without words that an earlier document has in the same place
    of the same 50 words in a row.

    Words are what stands between ASCII white space; an earlier document has a
    smaller doc_id.  Returns all columns with ``text`` cut, and n_words and
    n_removed; columns of those names are replaced.  Null texts stay null and
    have no words.  Rows without a doc_id stay whole and cut no others.  Rows
    with the same doc_id do not cut each other.  An empty table gives an empty
    result.
    """

    @F.pandas_udf("text string, n_words long, n_removed long")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, own in zip(texts, spans):
            if text is None or own is None:
                rows.append((text, len((text or "").encode().split()), 0))
            else:
                left, n, removed = without_words(text.encode(), own)
                rows.append((left.decode(), n, removed))
        return pd.DataFrame(rows, columns=["text", "n_words", "n_removed"])

    known = docs.withColumns({"_doc": F.col("doc_id").cast("long"), "_text": F.hash("text")})
    rows = known.where("_doc is not null and text is not null").select(F.col("_doc").alias("doc_id"), F.col("_text").alias("text_id"), F.col("text").cast("binary").alias("text"))
    spans = repeated_spans(spark, rows).groupBy("doc_id", "text_id").agg(F.collect_set(F.struct("begin", "end")).alias("_spans"))
    spans = spans.select(F.col("doc_id").alias("_doc"), F.col("text_id").alias("_text"), "_spans")
    found = known.join(spans, ["_doc", "_text"], "left").withColumn("_cut", cut("text", "_spans"))
    columns = [F.col("_cut.text") if c == "text" else F.col(c) for c in docs.columns if c not in ("n_words", "n_removed")]
    return found.select(*columns, "_cut.n_words", "_cut.n_removed")
