"""Ranked lexical search over an index in strata of equal length.

A document's length enters its score only through a whole number m, so
documents of equal m form a stratum.  Within a stratum postings lie by term
and term frequency, and what a term adds to a score is computed once for each
frequency.  The highest frequencies bound what any document of a stratum can
score: strata are visited from the highest bound down, until none can reach
the results found so far.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boxscore.llm.scratch import Scratch

# Letters and digits of ASCII in lower case and all bytes of other characters
# make terms; the rest stands between them.
_TERM_BYTES = bytes(x + 32 if chr(x).isupper() and x < 128 else x if x >= 128 or chr(x).isalnum() else 32 for x in range(256))
_TEXT_PART = 1 << 20
BLOCK_TERMS = 1_000_000  # terms of queries searched in one pass over the documents
TASK_POSTINGS = 500_000
MOST_TASKS = 10_000
INDEX_POSTINGS = 4_000_000  # postings that a task holds at once

_COUNTS = "doc_id long, n long, terms array<int>, tfs array<int>"
_FOUND = "item_id long, doc_id long, score long"


def count_terms(text: bytes) -> Counter:
    """Terms of a UTF-8 text with their numbers."""
    counts, clean, at = Counter(), text.translate(_TERM_BYTES), 0
    while at < len(clean):
        end = clean.find(b" ", at + _TEXT_PART)
        end = len(clean) if end < 0 else end
        counts.update(clean[at:end].split())
        at = end
    return counts


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = [(item, term) for item, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()) for term in count_terms(text or b"")]
        items, terms = zip(*pairs) if pairs else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(items, pa.int64()), pa.array(terms, pa.binary())], names=["item_id", "term"])


def _query_blocks(queries: DataFrame) -> Iterator[dict[int | None, list[bytes]]]:
    """The terms of all queries, in blocks of whole queries."""
    rows = queries.select(F.col("item_id").cast("long"), F.col("text").cast("binary")).mapInArrow(_query_terms, "item_id long, term binary")
    block, size = {}, 0
    for item, term in rows.distinct().orderBy("item_id", "term").toLocalIterator():
        if item not in block and size >= BLOCK_TERMS:
            yield block
            block, size = {}, 0
        block.setdefault(item, []).append(bytes(term))
        size += 1
    if block:
        yield block


def _term_counter(numbers: dict[bytes, int]):
    """Count each document's terms, and list those that queries have."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, terms, tfs, ends = [], [], [], [0]
            for text in batch.column(1):
                counts = count_terms(text.as_py() or b"")
                lengths.append(counts.total())
                known = [(numbers[x], n) for x, n in counts.items() if x in numbers]
                terms += [x for x, _ in known]
                tfs += [n for _, n in known]
                ends.append(len(terms))
            ends = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths, pa.int64()), pa.ListArray.from_arrays(ends, pa.array(terms, pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(tfs, pa.int32()))], names=["doc_id", "n", "terms", "tfs"])

    return run


class StratifiedIndex:
    """Postings of documents that come in order of their m."""

    def __init__(self, doc_ids: np.ndarray, m: np.ndarray, sizes: np.ndarray, terms: np.ndarray, tfs: np.ndarray, n_terms: int):
        self.doc_ids, self.n_terms = doc_ids, n_terms
        self.begins = np.flatnonzero(np.concatenate([[True], m[1:] != m[:-1]]))
        self.ends = np.append(self.begins[1:], len(m))
        strata = np.repeat(np.arange(len(self.begins)), self.ends - self.begins)
        docs = np.repeat(np.arange(len(m)), sizes)
        place = strata[docs] * n_terms + terms
        order = np.lexsort((tfs, place))
        self.docs, place, tfs = docs[order], place[order], tfs[order].astype(np.int64)
        # One impact for each term frequency of a term in a stratum.
        new_place = np.concatenate([[True], place[1:] != place[:-1]])
        first = np.flatnonzero(new_place | np.concatenate([[True], tfs[1:] != tfs[:-1]]))
        tf = tfs[first]
        impacts = 1_000_000_000 * tf // (1000 * tf + 8 * m[self.docs[first]])
        self.impacts = np.repeat(impacts, np.diff(np.append(first, len(tfs))))
        # Where each stratum's postings of a term lie; the last have the highest impact.
        at = np.flatnonzero(new_place)
        self.places, self.at = place[at], np.append(at, len(place))
        self.highest = self.impacts[self.at[1:] - 1]

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int, best: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The k best scores and their documents, ``best`` included."""
        scores, ids = best
        wanted = np.arange(len(self.begins))[:, None] * self.n_terms + terms
        found = np.minimum(np.searchsorted(self.places, wanted), len(self.places) - 1)
        held = self.places[found] == wanted
        bounds = (self.highest[found] * weights * held).sum(1)
        for s in np.argsort(-bounds, kind="stable").tolist():
            least = scores[-1] if len(scores) == k else 1
            if bounds[s] < least:
                break
            entries, own = found[s][held[s]], weights[held[s]]
            spans = [slice(self.at[x], self.at[x + 1]) for x in entries.tolist()]
            # Sums of whole numbers far below 2 ** 53 are exact in doubles.
            new = np.bincount(
                np.concatenate([self.docs[x] for x in spans]) - self.begins[s],
                np.concatenate([self.impacts[x] * w for x, w in zip(spans, own)])).astype(np.int64)
            hits = np.flatnonzero(new >= max(least, 1))
            if len(hits):
                scores, ids = np.append(scores, new[hits]), np.append(ids, self.doc_ids[self.begins[s] + hits])
                top = np.lexsort((ids, -scores))[:k]
                scores, ids = scores[top], ids[top]
        return scores, ids


def _searcher(queries: list[tuple[int | None, np.ndarray, np.ndarray]], n_terms: int, k: int):
    """Search all queries in a task's documents, which come by m."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[StratifiedIndex]:
        held, size = [], 0

        def index() -> StratifiedIndex:
            table = pa.Table.from_batches(held).combine_chunks()
            lists = table["terms"].combine_chunks()
            return StratifiedIndex(
                table["doc_id"].to_numpy(), table["m"].to_numpy(), np.diff(lists.offsets.to_numpy()),
                lists.flatten().to_numpy(), table["tfs"].combine_chunks().flatten().to_numpy(), n_terms)

        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                size += len(batch.column(2).flatten())
            if size > INDEX_POSTINGS:
                yield index()
                held, size = [], 0
        if held:
            yield index()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(queries)
        for index in parts(batches):
            best = [index.search(terms, weights, k, own) for (_, terms, weights), own in zip(queries, best)]
        items = [item for (item, _, _), (scores, _) in zip(queries, best) for _ in scores]
        if items:
            yield pa.RecordBatch.from_arrays(
                [pa.array(items, pa.int64()), pa.array(np.concatenate([ids for _, ids in best])),
                 pa.array(np.concatenate([scores for scores, _ in best]))], names=["item_id", "doc_id", "score"])

    return run


def _search_block(scratch: Scratch, docs: DataFrame, block: dict[int | None, list[bytes]], k: int, name: str) -> DataFrame | None:
    numbers = {term: i for i, term in enumerate(sorted({x for terms in block.values() for x in terms}))}
    counts = scratch.keep(docs.mapInArrow(_term_counter(numbers), _COUNTS), name)
    total = counts.where("n > 0").agg(F.count("*"), F.sum("n"), F.sum(F.size("terms").cast("long"))).first()
    n_docs, n_words, n_postings = total
    if not n_postings:
        return None
    # At most one row for each term of the block.
    held = dict(counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = {x: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for x, n in held.items()}
    queries = []
    for item, terms in block.items():
        own = np.array([numbers[x] for x in terms if numbers[x] in held], np.int64)
        if len(own):
            queries.append((item, own, np.array([weight[x] for x in own.tolist()], np.int64)))
    m = F.expr(f"10 + CAST(90 * CAST(n AS DECIMAL(18, 0)) * {n_docs}BD AS DECIMAL(38, 0)) div {n_words}BD")
    rows = counts.where("doc_id is not null and size(terms) > 0").select("doc_id", m.alias("m"), "terms", "tfs")
    tasks = min(math.ceil(n_postings / TASK_POSTINGS), MOST_TASKS)
    # A length that very many documents share is split among tasks by their ids.
    strata = rows.repartitionByRange(tasks, "m", F.xxhash64("doc_id")).sortWithinPartitions("m")
    return strata.mapInArrow(_searcher(queries, len(numbers), k), _FOUND)


def lexical_search(spark: SparkSession, docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest scores for each query.

    ``docs`` has doc_id and text, ``queries`` item_id and text; other columns
    are ignored.  Returns item_id, rank (from 1), doc_id and score, ties by
    smaller doc_id; documents that score nothing are left out.  Terms are
    ASCII letters and digits, in lower case, and all other characters beyond
    ASCII.  A document with n terms scores, for each different term of the query,
    ``w * (10**9 * tf div (1000 * tf + 8 * m))``, with ``m = 10 + 90 * n * N
    div L`` over N documents with L terms, and ``w = floor(1000 * ln((2 * N +
    2) / (2 * df + 1)))``.

    Null and empty texts have no terms.  Each row of ``docs`` is a document of
    its own; one without a doc_id counts in N, L and df but is never returned.
    Rows of ``queries`` with the same item_id are one query.  If either table
    is empty, so is the result.
    """
    scratch = Scratch(spark, "lexical-search")
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    found = spark.createDataFrame([], _FOUND)
    for i, block in enumerate(_query_blocks(queries)):
        part = _search_block(scratch, rows, block, k, f"counts-{i}")
        found = found if part is None else found.unionAll(part)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
