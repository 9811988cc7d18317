"""Token files: the ids of all documents in order of document id.

A token file is a folder of Parquet files whose rows are segments of about a
quarter million ids.  A segment holds whole documents: their ids and lengths,
and all token ids in one payload of patched frame-of-reference blocks
(:mod:`boxscore.llm.blocks`).  Spark's writer commits the files, so a lost
task leaves no half-written segment behind.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boxscore.llm.blocks import Blocks, encode
from boxscore.llm.tokens import text_encoder

SEGMENT_IDS = 1 << 18
SEGMENTS = "part long, segment long, ids_before long, n_ids long, doc_ids array<long>, doc_tokens array<long>, payload binary"
DOCUMENTS = "part long, ids_before long, doc_id long, n_tokens long, ids binary"


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = 1,
                      segment_ids: int = SEGMENT_IDS) -> None:
    """Encode every whole text of ``docs`` (doc_id, text; other columns are
    ignored), append ``end_id`` to each document and write the ids to the new
    folder ``path``.

    Null texts count as empty: the end id alone.  Documents lie in ascending
    doc_id order, nulls first; rows that share an id follow each other, by
    their text's hash.  An empty table gives files without segments.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(tokenizer_json), np.array([end_id], "<u4").tobytes()
        part, segment, before = TaskContext.get().partitionId(), 0, 0
        doc_ids, data = [], []

        def close() -> pa.RecordBatch:
            nonlocal segment, before
            lengths = [len(x) // 4 for x in data]
            row = [part, segment, before, sum(lengths), list(doc_ids), lengths, encode(np.frombuffer(b"".join(data), "<u4"))]
            segment, before = segment + 1, before + sum(lengths)
            doc_ids.clear(), data.clear()
            kinds = [pa.int64()] * 4 + [pa.list_(pa.int64())] * 2 + [pa.binary()]
            return pa.RecordBatch.from_arrays(
                [pa.array([x], k) for x, k in zip(row, kinds)],
                names=["part", "segment", "ids_before", "n_ids", "doc_ids", "doc_tokens", "payload"])

        size = 0
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist())):
                doc_ids.append(doc_id)
                data.append(ids + end)
                size += len(ids) // 4 + 1
                if size >= segment_ids:
                    yield close()
                    size = 0
        if doc_ids:
            yield close()

    text = F.coalesce("text", F.lit(""))
    ordered = (docs.select(F.col("doc_id").cast("long"), text.alias("text"))
               .repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text")))
    # The payload is packed already: compressing it again costs time only.
    ordered.mapInArrow(segments, SEGMENTS).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a token file: doc_id, start (ids of all
    documents before it), n_tokens and ids (little-endian unsigned 32-bit)."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                data = Blocks(row["payload"]).all().astype("<u4").tobytes()
                ends = np.cumsum(row["doc_tokens"])
                starts = ends - row["doc_tokens"]
                n = len(ends)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * n, pa.int64()), pa.array(row["ids_before"] + starts, pa.int64()),
                     pa.array(row["doc_ids"], pa.int64()), pa.array(row["doc_tokens"], pa.int64()),
                     pa.array([data[4 * a:4 * b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary())],
                    names=["part", "ids_before", "doc_id", "n_tokens", "ids"])

    segments = spark.read.schema(SEGMENTS).parquet(path)
    # One row per part: their ids so far, added up in order.
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    offset = F.sum("n_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = parts.select("part", F.coalesce(offset, F.lit(0)).alias("offset"))
    return (segments.mapInArrow(documents, DOCUMENTS).join(offsets, "part")
            .select("doc_id", (F.col("offset") + F.col("ids_before")).alias("start"), "n_tokens", "ids"))
