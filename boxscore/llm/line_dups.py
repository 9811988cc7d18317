"""Repeated passages, found as windows of three lines or of 25 words.

Every three lines in a row are hashed, where a long line counts as several
lines of twelve words.  Where a window occurs more than once in the corpus,
all occurrences but the first are cut; overlapping windows cover a passage of
any length.

A passage can also begin anywhere in a line.  So windows of 25 words begin at
points that only the words around them decide: the pair of words with the
smallest hash of every twelve pairs in a row.  Two texts that share 36 words in
a row share such a point and its window, wherever the words stand.  Up to
eleven words at each end of such a passage can lie outside its windows.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxscore.llm.scratch import Scratch

WINDOW = 3
TEXTS = 500
WINDOW_WORDS, PAIRS = 25, 12
# A line: up to twelve words and the white space after them, or to its end.
_LINES = re.compile(r"(?:[^\S\n]*[^\s]+){1,12}[^\S\n]*\n?|[^\S\n]*\n|[^\S\n]+")
# By code point, whether a character is part of a word; the last for all above.
_LETTERS = np.array([not chr(x).isspace() for x in range(0x3002)])
# A span is its first character's place times 2 ** 32, plus the place after its last.
WINDOWS = "doc_id long, text_id int, span long, high long, low int"
REPEATED = "doc_id long, text_id int, span long, high long, low int, first boolean"
# Windows found often in a hundredth of the documents are split among tasks.
SAMPLE, OFTEN, MOST_OFTEN, PARTS = 0.01, 20, 1000, 256


def lines_of(text: str) -> list[str]:
    """The text cut into lines; joined they are the text again."""
    return _LINES.findall(text)


def line_windows(text: str) -> Iterator[tuple[int, int, str]]:
    """Begin, end and content of every three lines in a row, but for those
    inside a long line, which windows of words cover."""
    lines = lines_of(text)
    own, ends = [x.strip() for x in lines], [0, *accumulate(map(len, lines))]
    breaks = [True, *(x.endswith("\n") for x in lines)]
    breaks[-1] = True
    for i in range(len(lines) - WINDOW + 1):
        if any(breaks[i:i + WINDOW + 1]) and any(own[i:i + WINDOW]):
            yield ends[i], ends[i + WINDOW], "\n".join(own[i:i + WINDOW])


def word_windows(text: str) -> Iterator[tuple[int, int, str]]:
    """Begin, end and content of the windows of words; a space after the last
    word goes with it."""
    letters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    in_word = np.zeros(len(letters) + 2, bool)
    in_word[1:-1] = _LETTERS[np.minimum(letters, len(_LETTERS) - 1)]
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    begins, ends = edges[::2], edges[1::2]
    if len(begins) < WINDOW_WORDS:
        return
    words = np.add.reduceat(letters * letters * in_word[1:-1], begins, dtype=np.uint32).astype(np.uint64)
    pairs = (words[:-1] * np.uint64(0x9E3779B97F4A7C15)) ^ (words[1:] * np.uint64(0xC2B2AE3D27D4EB4F))
    pairs = (pairs ^ (pairs >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    # The hash above, the place below: the smallest is also the leftmost.
    pairs = pairs & np.uint64(0xFFFFFFFF << 32) | np.arange(len(pairs), dtype=np.uint64)
    width = 1
    while width < PAIRS:
        step = min(width, PAIRS - width)
        pairs, width = np.minimum(pairs[:-step], pairs[step:]), width + step
    first = (pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = first[np.concatenate([[True], first[1:] != first[:-1]])]
    first = first[first <= len(begins) - WINDOW_WORDS]
    for begin, end in zip(begins[first].tolist(), ends[first + WINDOW_WORDS - 1].tolist()):
        yield begin, end + text.startswith(" ", end), text[begin:end]


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [x.split()[0] for x in WINDOWS.split(", ")]
    # A text has hundreds of windows, so few texts are cut at a time.
    for batch in (x.slice(i, TEXTS) for x in batches for i in range(0, x.num_rows, TEXTS)):
        counts, digests, spans = [], [], []
        for text in batch.column(2):
            text, before = text.as_py() or "", len(spans)
            for windows in (line_windows(text), word_windows(text)):
                for begin, end, content in windows:
                    spans.append(begin << 32 | end)
                    digests.append(xxhash.xxh3_128_digest(content.encode("utf-8", "surrogatepass")))
            counts.append(len(spans) - before)
        keys = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
        row = pa.array(np.repeat(np.arange(len(counts)), counts))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(row), batch.column(1).take(row), pa.array(spans, pa.int64()),
             pa.array(keys[:, 0]), pa.array(keys[:, 1].astype(np.int32))], names=names)


def without_spans(text: str, spans: list[int]) -> tuple[str, int, int]:
    """The text without its spans, its number of lines, and how many of these
    lost something."""
    starts = [0, *accumulate(map(len, lines_of(text)))][:-1]
    kept, at, touched, counted = [], 0, 0, 0
    for span in sorted(spans):
        begin, end = max(span >> 32, at), span & 0xFFFFFFFF
        if end > begin:
            kept.append(text[at:begin])
            line, after = max(bisect_right(starts, begin) - 1, counted), bisect_left(starts, end)
            touched, counted, at = touched + max(after - line, 0), max(after, counted), end
    return "".join([*kept, text[at:]]), len(starts), touched


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows in order of window and place, those whose window stood at an
    earlier place, and the first places of windows that are split."""
    names = [x.split()[0] for x in REPEATED.split(", ")]
    before = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if before is not None:
            table = pa.concat_tables([before, table])
        if not table.num_rows:
            continue
        table = table.combine_chunks()
        # A missing doc_id is a place of its own, before all others.
        missing = table["doc_id"].is_null().to_numpy()
        place = [missing, *(table[x].fill_null(0).to_numpy() for x in ("doc_id", "text_id", "span"))]
        window = [table[x].to_numpy() for x in ("high", "low", "part")]
        begins = np.concatenate([[True], np.logical_or.reduce([x[1:] != x[:-1] for x in window])])
        group = np.maximum.accumulate(np.where(begins, np.arange(len(begins)), 0))
        later = np.logical_or.reduce([x != x[group] for x in place])
        first = begins & (window[2] >= 0)
        if before is not None:  # told already; here only to compare with
            later[0] = first[0] = False
        rows = np.flatnonzero(later | first)
        out = table.select(names[:-1]).take(rows).combine_chunks()
        yield from out.append_column("first", pa.array(first[rows])).to_batches()
        before = table.slice(group[-1], 1)


def covered_lines(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Documents (doc_id, text_id) with the spans of their windows that occur
    earlier: in a smaller doc_id, or above in the same text.

    Windows are shuffled once and told from their first place while a sorted
    task passes by.  The most frequent ones, known from a sample, go to many
    tasks; the first places that these find are compared afterwards.
    """
    scratch, key = Scratch(spark, "line-duplicates"), ["high", "low"]
    docs = docs.select("doc_id", "text_id", "text")
    often = docs.sample(SAMPLE, 1).mapInArrow(_windows, WINDOWS).groupBy(key).count().where(F.col("count") >= OFTEN)
    often = scratch.keep(often.orderBy(F.desc("count"), *key).limit(MOST_OFTEN).select(*key, F.lit(True).alias("often")), "often")
    windows = docs.mapInArrow(_windows, WINDOWS).join(F.broadcast(often), key, "left")
    part = F.when(F.col("often"), F.pmod(F.hash("doc_id", "text_id"), F.lit(PARTS))).otherwise(-1)
    windows = windows.select("doc_id", "text_id", "span", *key, part.alias("part")).repartition(*key, "part")
    found = windows.sortWithinPartitions(*key, "part", "doc_id", "text_id", "span").mapInArrow(_repeated, REPEATED)
    found = scratch.keep(found, "repeated")
    # At most one row for each part of a frequent window.
    place = F.struct("doc_id", "text_id", "span")
    firsts = found.where("first")
    earliest = F.broadcast(firsts.groupBy(key).agg(F.min(place).alias("earliest")))
    later = found.where("not first").unionAll(firsts.join(earliest, key).where(~place.eqNullSafe(F.col("earliest"))).select(found.columns))
    return later.groupBy("doc_id", "text_id").agg(F.collect_set("span").alias("covered"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` without the later occurrences of repeated passages.

    Returns all columns with ``text`` cut, and n_lines and n_removed; columns
    of those names are replaced.  n_removed counts the lines that lost words.
    Texts of fewer than three lines and 25 words stay as they are, null ones
    null.  A row without a doc_id comes before all
    others.  Rows alike in doc_id and text count as one document and are cut
    alike.  An empty table gives an empty result.
    """

    @F.pandas_udf("text string, n_lines int, n_removed int")
    def cut(texts: pd.Series, covered: pd.Series) -> pd.DataFrame:
        rows = []
        for text, spans in zip(texts, covered):
            if spans is None:
                rows.append((text, len(lines_of(text)) if text is not None else 0, 0))
            else:
                rows.append(without_spans(text, spans.tolist()))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_removed"])

    known = docs.withColumns({"_doc": F.col("doc_id").cast("long"), "_text": F.hash("text")})
    places = known.select(F.col("_doc").alias("doc_id"), F.col("_text").alias("text_id"), "text")
    scratch = Scratch(spark, "line-duplicates")
    covered = scratch.keep(covered_lines(spark, places), "covered")
    scratch.free_shuffles()
    covered = covered.select(F.col("doc_id").alias("_id"), F.col("text_id").alias("_text"), F.col("covered").alias("_covered"))
    found = known.join(covered, known["_doc"].eqNullSafe(covered["_id"]) & (known["_text"] == covered["_text"]), "left")
    # Else a filter on the result would cut every text a second time, in Python
    # workers of its own.
    found = found.withColumn("_cut", cut.asNondeterministic()("text", "_covered"))
    columns = [F.col("_cut.text") if c == "text" else known[c] for c in docs.columns if c not in ("n_lines", "n_removed")]
    return found.select(*columns, "_cut.n_lines", "_cut.n_removed")
