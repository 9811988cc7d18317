"""The trie of conversation starts, built by peeling off last turns.

A node is a sequence of turns with which conversations start.  The trie is
discovered from its deepest level up: nodes of a level merge with the
conversations that end there, are counted, lose their last turn and are
grouped again by what is left.  Turns that no other conversation has in its
place are a bare path below the last shared node, and are peeled off at once,
so there are as many steps as the deepest shared node has turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxscore.llm.frequent_keys import join_by_frequency
from boxscore.llm.scratch import Scratch

_PATHS = "conv_id long, keys array<binary>, sizes array<long>"
_IDS_BYTES = 1 << 20
_NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
_NO_ENDS = hashlib.sha256(b"").hexdigest()


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation, whose turns come in order: the digest of
    each of its starts and the bytes of each text."""
    current, keys, sizes, done = None, [], [], []

    def batch() -> pa.RecordBatch:
        columns = zip(*done)
        kinds = [pa.int64(), pa.list_(pa.binary()), pa.list_(pa.int64())]
        return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, kinds)], names=["conv_id", "keys", "sizes"])

    for rows in batches:
        for conv, turn, size in zip(*(rows.column(i).to_pylist() for i in range(3))):
            if conv != current:
                if current is not None:
                    done.append((current, keys, sizes))
                current, keys, sizes = conv, [], []
            if turn is not None:
                keys.append(hashlib.md5((keys[-1] if keys else b"") + turn).digest())
                sizes.append(size)
        if done:
            yield batch()
            done = []
    if current is not None:
        done.append((current, keys, sizes))
        yield batch()


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids of each node in a row, joined by commas into long strings."""
    key, first, ids, size = None, None, [], 0

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"key": pa.array([key], pa.binary()), "first": pa.array([first], pa.int64()), "ids": [",".join(ids)]})

    for rows in batches:
        for own, conv in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist()):
            if own != key or size > _IDS_BYTES:
                if ids:
                    yield row()
                key, first, ids, size = own, conv, [], 0
            ids.append(str(conv))
            size += len(ids[-1]) + 1
    if ids:
        yield row()


def _ids_sha256(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of all ids of a node, whose strings come in order."""
    key, digest = None, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"key": pa.array([key], pa.binary()), "ends_sha256": [digest.hexdigest()]})

    for rows in batches:
        for own, ids in zip(rows.column(0).to_pylist(), rows.column(2).to_pylist()):
            if own == key:
                digest.update(b",")
            else:
                if digest:
                    yield row()
                key, digest = own, hashlib.sha256()
            digest.update(ids.encode())
    if digest:
        yield row()


def _conversation_paths(turns: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    role, text = (F.coalesce(F.col(x), F.lit("")) for x in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.char_length(role).cast("string"), F.lit(" "), role, text)))
    rows = turns.select(F.col("conv_id").cast("long"), digest.alias("digest"), F.octet_length(text).cast("long").alias("size"), F.col("turn").cast("long"), role.alias("role"))
    if conv_ids is not None:
        none = [F.lit(None).cast(x).alias(n) for n, x in [("digest", "binary"), ("size", "long"), ("turn", "long"), ("role", "string")]]
        rows = rows.unionByName(conv_ids.select(F.col("conv_id").cast("long"), *none))
    rows = rows.where("conv_id is not null").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "digest")
    return rows.mapInArrow(_paths, _PATHS)


def _ends(scratch: Scratch, ended: DataFrame) -> DataFrame:
    """For each node with ends, a digest of the conversations that end there.

    Ids are sorted and joined in many tasks, also those of one node; its digest
    has to read the joined strings one after the other, and holds one at a time.
    """
    ids = ended.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id").mapInArrow(_joined_ids, "key binary, first long, ids string")
    ids = ids.repartition("key").sortWithinPartitions("key", "first")
    return scratch.keep(ids.mapInArrow(_ids_sha256, "key binary, ends_sha256 string"), "ends")


def conversation_trie(spark: SparkSession, turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """All nodes of the trie of conversations, from its root without turns.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.
    Turns come in order of ``turn``, missing ones first, then of role.  Null
    roles and texts count as empty; repeated rows are turns of their own; rows
    without a conv_id are left out.  ``conv_ids`` may name conversations
    without turns, which end at the root.  Without conversations there are no
    nodes.

    Returns for each node: conv_id, the smallest of the conversations that
    start with it; depth, its number of turns; parent_conv_id, its parent's
    conv_id; n_convs, their number; n_children; n_leaves, the nodes without
    children at or below it; saved_tokens, the bytes of text that need not be
    repeated at or below it if its turns are kept once; ends_sha256, a digest
    of the ids of the conversations that end with it, in order, joined by
    commas.
    """
    scratch = Scratch(spark, "conversation-trie")
    paths = scratch.keep(_conversation_paths(turns, conv_ids), "paths")
    starts = paths.select("conv_id", F.posexplode("keys").alias("place", "key"))
    own = starts.groupBy("key").agg(F.count("*").alias("n"), F.min("conv_id").alias("conv_id"), F.min("place").alias("place")).where("n = 1")
    own = own.groupBy("conv_id").agg(F.min("place").alias("shared"))
    stubs = paths.join(own, "conv_id", "left").withColumn("length", F.size("keys"))
    stubs = scratch.keep(stubs.withColumn("shared", F.coalesce("shared", "length")), "stubs")
    deepest = stubs.agg(F.max("shared")).first()[0]
    if deepest is None:
        return spark.createDataFrame([], "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string")

    levels, below = [], None
    for depth in range(deepest, -1, -1):
        tail = (F.col("length") > depth).cast("long")
        active = stubs.where(F.col("shared") == depth).select(
            "conv_id", F.lit(1).cast("long").alias("n_convs"), tail.alias("n_children"), tail.alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"),
            F.slice("keys", 1, depth).alias("keys"), F.slice("sizes", 1, depth).alias("sizes"))
        if below is not None:
            active = active.unionByName(below.select(
                "conv_id", "n_convs", F.lit(1).cast("long").alias("n_children"), "n_leaves", "saved_tokens",
                F.slice("keys", 1, depth).alias("keys"), F.slice("sizes", 1, depth).alias("sizes")))
        key = F.col("keys")[depth - 1] if depth else F.lit(b"")
        size = F.first("sizes")[depth - 1] if depth else F.lit(0)
        sums = [F.sum(x).alias(x) for x in ("n_convs", "n_children")]
        level = active.groupBy(key.alias("key")).agg(
            F.min("conv_id").alias("conv_id"), *sums, F.greatest(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"),
            (F.sum("saved_tokens") + (F.sum("n_convs") - 1) * size).alias("saved_tokens"), F.first("keys").alias("keys"), F.first("sizes").alias("sizes"))
        below = scratch.keep(level.withColumn("depth", F.lit(depth).cast("long")), f"level-{depth}")
        levels.append(below)

    nodes = levels[0]
    for level in levels[1:]:
        nodes = nodes.unionAll(level)
    ended = stubs.where("shared = length").select(F.when(F.col("length") > 0, F.element_at("keys", -1)).otherwise(F.lit(b"")).alias("key"), "conv_id")
    nodes = nodes.join(_ends(scratch, ended), "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(_NO_ENDS)))
    parent_key = F.when(F.col("depth") > 1, F.try_element_at("keys", (F.col("depth") - 1).cast("int"))).otherwise(F.lit(b""))
    nodes = scratch.keep(nodes.withColumn("parent", parent_key).drop("keys", "sizes"), "nodes")

    # Bare paths: one conversation, one leaf, nothing to save.
    tails = stubs.where("length > shared").withColumn("depth", F.explode(F.sequence(F.col("shared") + 1, "length")))
    last = F.col("depth") == F.col("length")
    above = F.when(F.col("shared") > 0, F.try_element_at("keys", F.col("shared"))).otherwise(F.lit(b""))
    tails = tails.select(
        "conv_id", F.col("depth").cast("long").alias("depth"), F.lit(1).cast("long").alias("n_convs"), (~last).cast("long").alias("n_children"),
        F.lit(1).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"),
        F.when(last, F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(F.lit(_NO_ENDS)).alias("ends_sha256"),
        F.when(F.col("depth") == F.col("shared") + 1, above).alias("parent"))
    parents = nodes.where("n_children > 0").select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    shared = nodes.where("depth > 0").drop("key").unionByName(tails.where("parent is not null"))
    joined = join_by_frequency(shared, parents.withColumnRenamed("n_children", "rows"), "parent", "rows")
    return joined.select(_NODE).unionByName(
        tails.where("parent is null").withColumn("parent_conv_id", F.col("conv_id")).select(_NODE)).unionByName(
        nodes.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long")).select(_NODE))
