"""Packing documents into training sequences with their lexical neighbours.

Documents are dealt to shards by their content: in the order of the smallest
hashes of their tokens, which texts of much the same words share, wherever the
table has them.  A shard holds an inverted index with BM25
weights (document frequencies are counted over the whole table).  Starting
from a seed document, its best unused neighbours fill the current window; the
one that crosses the window's end goes on in the next window as its seed.  So
related texts share a window and only a task's last window needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxscore.llm.scratch import Scratch
from boxscore.llm.tokens import drop_text_encoder, text_encoder

PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
SHARD_DOCS, SHARD_IDS = 4096, 8_000_000
QUERY_TERMS = 12
KEY_HASHES = 8
K1, B = 1.2, 0.75


def content_key(ids: bytes) -> bytes:
    """The smallest hashes of a text's ids, smallest first.  The more two texts
    have in common, the longer the beginning that their keys share.  They are
    hashed once more, so that long texts, whose smallest hashes are smaller,
    do not come together."""
    hashes = np.frombuffer(ids, "<u4") * np.uint32(0x9E3779B1)
    some = 8 * KEY_HASHES
    key = np.unique(np.partition(hashes, some)[:some] if len(hashes) > some else hashes)
    if len(key) < KEY_HASHES and len(hashes) > some:  # few ids, often repeated
        key = np.unique(hashes)
    key = key[:KEY_HASHES]
    return ((key ^ (key >> np.uint32(15))) * np.uint32(0x85EBCA6B)).astype(">u4").tobytes()


def id_type(vocabulary: int) -> np.dtype:
    """The narrowest type for the ids of a vocabulary.  Intermediate tables
    hold ids in it."""
    return np.dtype("<u2" if vocabulary <= 1 << 16 else "<u4")


def document_frequencies(tokens: DataFrame, vocabulary: int) -> np.ndarray:
    """In how many rows of ``tokens`` (ids) each token id occurs.  The result
    has one number per id of the vocabulary, whatever the table's size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(vocabulary, np.int64)
        for batch in batches:
            for ids in batch.column(0).to_pylist():
                found[np.frombuffer(ids, id_type(vocabulary))] += 1  # once, however often an id is listed
        own = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(own, pa.int64()), pa.array(found[own], pa.int64())], names=["token", "docs"])

    total = np.zeros(vocabulary, np.int64)
    counts = tokens.select("ids").mapInArrow(count, "token long, docs long").groupBy("token").agg(F.sum("docs").alias("docs"))
    for token, docs in counts.collect():  # at most one row per vocabulary entry
        total[token] = docs
    return total


class ShardIndex:
    """BM25 postings of one shard's documents, by token id."""

    def __init__(self, docs: list[np.ndarray], idf: np.ndarray, mean_length: float):
        self.unused = np.ones(len(docs), bool)
        terms, weights, self.queries = [], [], []
        for ids in docs:
            own = np.sort(ids, kind="stable")
            first = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
            count = np.diff(first, append=len(own))
            term = own[first]
            weight = idf[term] * (count * (K1 + 1) / (count + K1 * (1 - B + B * len(ids) / mean_length))).astype(np.float32)
            best = np.argpartition(-weight, QUERY_TERMS)[:QUERY_TERMS] if len(term) > QUERY_TERMS else slice(None)
            self.queries.append(term[best])
            terms.append(term)
            weights.append(weight)
        doc = np.repeat(np.arange(len(docs), dtype=np.int32), [len(x) for x in terms])
        term = np.concatenate(terms)
        order = np.argsort(term, kind="stable")
        self.doc, self.weight = doc[order], np.concatenate(weights)[order]
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(term, minlength=len(idf)))]).tolist()

    def neighbours(self, seed: int, most: int = 16) -> list[int]:
        """Unused documents that share the seed's heaviest terms, best first."""
        score = np.zeros(len(self.unused), np.float32)
        for term in self.queries[seed].tolist():
            own = slice(self.starts[term], self.starts[term + 1])
            score[self.doc[own]] += self.weight[own]
        score *= self.unused
        best = np.argpartition(-score, most)[:most] if len(score) > most else np.arange(len(score))
        best = best[score[best] > 0]
        return best[np.lexsort((best, -score[best]))].tolist()


def reading_order(index: ShardIndex, lengths: list[int], window: int, filled: int) -> Iterator[int]:
    """Every document of the shard once: a seed, then its neighbours until
    the window that held the seed's end is full, then on from the last one."""
    seed = 0
    while True:
        while seed < len(lengths) and not index.unused[seed]:
            seed += 1
        if seed == len(lengths):
            return
        last = seed
        while last is not None:
            if index.unused[last]:
                index.unused[last] = False
                filled = (filled + lengths[last]) % window
                yield last
            near, last = index.neighbours(last), None
            for doc in near:
                index.unused[doc] = False
                crosses = filled + lengths[doc] >= window
                filled = (filled + lengths[doc]) % window
                yield doc
                if crosses:
                    last = doc
                    break


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer_json: str, window: int = 2048,
                   end_id: int = 1) -> DataFrame:
    """Pack every whole text of ``docs`` (doc_id, text; other columns are
    ignored) into sequences of ``window`` ids.

    Returns one row per piece: doc_id, start (the document's ids before it),
    length, doc_tokens, sequence_id, offset in the sequence, and ids as
    little-endian unsigned 32-bit integers.  Null and empty texts are the end
    id alone; rows that repeat an id or a text are packed as documents of
    their own; a null doc_id stays null.  An empty table gives no pieces.
    """
    scratch = Scratch(spark, "packing")
    vocabulary = text_encoder(tokenizer_json).vocabulary
    kind = id_type(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(tokenizer_json), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            ids, keys = [], []
            for own in encoder.encode([x or "" for x in batch.column(1).to_pylist()]):
                own += end
                keys.append(content_key(own))
                ids.append(np.frombuffer(own, "<u4").astype(kind).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary()), pa.array(keys, pa.binary())], names=["doc_id", "ids", "key"])

    tokens = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids binary, key binary")
    tokens = scratch.keep(tokens, "tokens")
    size = tokens.agg(F.count("*"), F.sum(F.length("ids"))).first()
    found = document_frequencies(tokens, vocabulary)
    idf = np.log1p((size[0] - found + 0.5) / (found + 0.5)).astype(np.float32)
    mean_length = (size[1] or kind.itemsize) / kind.itemsize / max(size[0], 1)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drop_text_encoder()  # the shards need its memory
        at = 0  # ids that this task has packed
        first = TaskContext.get().partitionId() << 32
        for doc_ids, data in shards(batches, kind):
            index = ShardIndex(data, idf, mean_length)
            lengths = [len(x) for x in data]
            rows: list[tuple] = []
            held = 0
            for doc in reading_order(index, lengths, window, at % window):
                start, length = 0, lengths[doc]
                while start < length:
                    n = min(length - start, window - at % window)
                    rows.append((doc_ids[doc], start, n, length, first + at // window, at % window, data[doc][start:start + n].astype("<u4").tobytes()))
                    start, at, held = start + n, at + n, held + n
                if held >= 1_000_000:
                    yield batch_of(rows)
                    rows, held = [], 0
            if rows:
                yield batch_of(rows)
            del doc_ids, data, index, rows  # before the next shard is read

    # The doc_id splits large groups of equal keys among tasks.
    dealt = tokens.repartitionByRange("key", "doc_id").sortWithinPartitions("key", "doc_id")
    return dealt.select("doc_id", "ids").mapInArrow(pack, PIECES)


def shards(batches: Iterator[pa.RecordBatch], kind: np.dtype) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Cut a task's rows (doc_id, ids) into shards that fit in memory."""
    doc_ids, data, size = [], [], 0
    for batch in batches:
        for doc_id, ids in zip(batch.column(0), batch.column(1)):
            doc_ids.append(doc_id.as_py())
            data.append(np.frombuffer(ids.as_py(), kind))
            size += len(data[-1])
            if len(data) >= SHARD_DOCS or size >= SHARD_IDS:
                full = doc_ids, data
                doc_ids, data, size = [], [], 0
                yield full
                del full
    if data:
        yield doc_ids, data


def batch_of(rows: list[tuple]) -> pa.RecordBatch:
    names = [x.split()[0] for x in PIECES.split(", ")]
    kinds = [pa.int64()] * 6 + [pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names=names)
