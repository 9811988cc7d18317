"""Near-duplicate documents by MinHash.

A document is its set of five-word shingles.  Universal hash functions give
each set 128 minima; sets that agree on the four minima of one of 32 bands
meet in a bucket (at a similarity of 0.75 all but 5 pairs in a million do).
Pairs whose signatures disagree too much are dropped, the rest are confirmed
on the full sets, and connected components join what is linked.  Each document
is first compared with the centre of its buckets; what that leaves apart is
compared in blocks of bounded size, so that a large group makes no table of
pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxscore.llm.components import connected_components
from boxscore.llm.scratch import Scratch
from boxscore.operators.sizing import bounded_broadcast

SHINGLE_WORDS = 5
PERCENT = 75
BANDS, ROWS = 32, 4
# What one side of a block comparison holds: documents, and their shingles.
BLOCK_DOCS, BLOCK_SHINGLES = 128, 1_000_000
FEATURES = "doc_id long, n_shingles long, set_id binary, bands array<long>, s0 long, s1 long, s2 long, s3 long"

_random = np.random.default_rng(20)
_WORD_FACTORS = _random.integers(0, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FACTORS = _random.integers(0, 1 << 63, (BANDS * ROWS, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _random.integers(0, 1 << 63, (BANDS * ROWS, 1), dtype=np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def shingles(text: str | None) -> np.ndarray:
    """The text's distinct shingles as sorted 64-bit hashes.  Only A-Z are
    lower-cased; words end at blanks, tabs and line ends.  A text of one to
    four words is one shingle; one without words has none."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = max(1, len(words) - SHINGLE_WORDS + 1)
    mixed = np.full(n, min(len(words), SHINGLE_WORDS), np.uint64)
    for i in range(min(len(words), SHINGLE_WORDS)):
        mixed += _mix(hashes[i:i + n]) * _WORD_FACTORS[i]
    mixed = np.sort(_mix(mixed))
    return mixed[np.concatenate([[True], mixed[1:] != mixed[:-1]])]


def minima(hashes: np.ndarray) -> np.ndarray:
    """The set's smallest value under each hash function x -> (ax + b) >> 32."""
    least = np.full(len(_FACTORS), ~np.uint64(0))
    keys = hashes >> np.uint64(32)
    for at in range(0, len(keys), 1024):  # stays in the processor's cache
        np.minimum(least, (_FACTORS * keys[at:at + 1024] + _OFFSETS).min(axis=1), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


def similar(a: np.ndarray, b: np.ndarray, percent: int = PERCENT) -> bool:
    """Whether two sorted sets share at least that part of their union."""
    small, large = sorted((a, b), key=len)
    if 100 * len(small) < percent * len(large) or not len(small):
        return False
    at = np.searchsorted(large, small)
    shared = int(np.count_nonzero(large[np.minimum(at, len(large) - 1)] == small))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    place = np.uint64(2) * np.arange(32, dtype=np.uint64)
    for batch in batches:
        texts = batch.column(1)
        for begin in range(0, len(texts), 1000):
            sizes, sets, bands, bits = [], [], [], []
            for text in texts.slice(begin, 1000):
                own = shingles(text.as_py())
                sizes.append(len(own))
                sets.append(xxhash.xxh3_128_digest(own.tobytes()))
                if len(own):
                    least = minima(own)
                    bands.append(_mix(least[0::4] * _WORD_FACTORS[0] + least[1::4] * _WORD_FACTORS[1] + least[2::4] * _WORD_FACTORS[2]
                                      + least[3::4] * _WORD_FACTORS[3]).view(np.int64))
                    bits.append(((least & np.uint32(3)).astype(np.uint64).reshape(4, 32) << place).sum(axis=1, dtype=np.uint64).view(np.int64))
                else:
                    bands.append(None)
                    bits.append(np.zeros(4, np.int64))
            signature = np.array(bits).reshape(-1, 4)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(begin, 1000), pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()), pa.array(bands, pa.list_(pa.int64())),
                 *(pa.array(signature[:, i]) for i in range(4))],
                names=[x.split()[0] for x in FEATURES.split(", ")])


def _most_different(percent: int) -> int:
    """In how many two-bit minima sets with that similarity differ, plus five
    standard deviations."""
    n = BANDS * ROWS
    agree = percent / 100 + (1 - percent / 100) / 4
    return int(n * (1 - agree) + 5 * (n * agree * (1 - agree)) ** 0.5)


def _may_link(percent: int) -> str:
    """Whether the signatures of rows a and b allow that similarity."""
    differ = [f"bit_count(((a.s{i} ^ b.s{i}) | shiftrightunsigned(a.s{i} ^ b.s{i}, 1)) & 6148914691236517205L)" for i in range(4)]
    return f"{' + '.join(differ)} <= {_most_different(percent)}"


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, own = None, np.zeros(0, np.uint64)
        for batch in batches:
            ids, keep = batch.column(0), []
            for a, text_a, text_b in zip(ids.to_pylist(), batch.column(2), batch.column(3)):
                if a != last:  # rows of one document mostly follow each other
                    last, own = a, shingles(text_a.as_py())
                keep.append(similar(own, shingles(text_b.as_py()), percent))
            yield pa.RecordBatch.from_arrays([ids, batch.column(1)], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    first = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(second, "b").join(first, "a").select("a", "b", "text_a", "text_b").mapInArrow(confirm, "a long, b long")


def _links_within(rows: list[tuple], percent: int) -> list[tuple[int, int]]:
    """Links between documents of different components.  ``rows`` holds
    (doc_id, block, component, s0, s1, s2, s3, text) of one block or two; of
    two, only pairs across them count."""
    ids, blocks, components = (np.array([row[i] for row in rows], np.int64) for i in range(3))
    signatures = np.array([row[3:7] for row in rows], np.int64).view(np.uint64)
    apart, one, low = blocks[0] != blocks[-1], np.uint64(1), np.uint64(0x5555555555555555)
    sets: dict[int, np.ndarray] = {}

    def own(i: int) -> np.ndarray:
        if i not in sets:
            sets[i] = shingles(rows[i][7].as_py())
        return sets[i]

    links = []
    for i in range(len(rows) - 1):
        differ = signatures[i + 1:] ^ signatures[i]
        near = np.bitwise_count((differ | (differ >> one)) & low).sum(axis=1) <= _most_different(percent)
        near &= components[i + 1:] != components[i]
        if apart:
            near &= blocks[i + 1:] != blocks[i]
        others = [j for j in (np.flatnonzero(near) + i + 1).tolist() if len(own(j))]
        if not others or not len(own(i)):
            continue
        # Count what each other set shares with this one, all in one pass.
        sizes = np.array([len(own(j)) for j in others])
        joined = np.concatenate([own(j) for j in others])
        at = np.minimum(np.searchsorted(own(i), joined), len(own(i)) - 1)
        shared = np.add.reduceat(own(i)[at] == joined, np.cumsum(sizes) - sizes, dtype=np.int64)
        linked = 100 * shared >= percent * (sizes + len(own(i)) - shared)
        links += [(int(ids[i]), int(ids[j])) for j, yes in zip(others, linked) if yes]
    return links


def _links_between_components(apart: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between documents that share a centre but no component.

    ``apart`` has centre, doc_id, component, n_shingles, s0-s3 and text.  The
    documents around a centre are dealt out to blocks of bounded size, and
    every two blocks meet in one group of rows.
    """
    sizes = apart.groupBy("centre").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_DOCS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks"))
    dealt = (apart.join(sizes, "centre").withColumn("block", F.expr("pmod(xxhash64(doc_id), blocks)"))
             .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
             .select("centre", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"),
                     "doc_id", "block", "component", "s0", "s1", "s2", "s3", "text"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns[:-1]), batch.columns[-1]))
        for _, group in groupby(rows, key=lambda row: row[:3]):
            links = _links_within([row[3:] for row in group], percent)
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*links)], names=["a", "b"])

    return (dealt.repartition("centre", "x", "y").sortWithinPartitions("centre", "x", "y", "block")
            .mapInArrow(link, "a long, b long"))


def near_duplicates(spark: SparkSession, docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Group documents linked by a shingle similarity of ``percent`` or more.

    ``docs`` has doc_id and text; other columns are ignored.  Returns doc_id,
    n_shingles, component_id (the smallest doc_id reachable over links) and
    kept (whether the document is that one).  Texts that are null, empty or
    without words are linked with nothing.  Rows with a null doc_id cannot be
    linked: their component is null and they are kept.  Rows that share a
    doc_id are one node of the graph, linked by its longest text, and each
    gets a row.  An empty table gives an empty result.
    """
    scratch = Scratch(spark, "near-duplicates")
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    features = scratch.keep(docs.mapInArrow(_features, FEATURES), "features")

    # Documents with equal sets are one class, led by their smallest id.
    known = features.where("doc_id is not null and n_shingles > 0")
    leaders = known.groupBy("set_id").agg(F.min("doc_id").alias("leader"))
    same = known.join(leaders, "set_id").where("doc_id <> leader").select("doc_id", "leader")
    classes = scratch.keep(
        known.join(leaders.select(F.col("leader").alias("doc_id"), "set_id"), ["doc_id", "set_id"]).dropDuplicates(["doc_id", "set_id"])
        .select("doc_id", "n_shingles", "bands", "s0", "s1", "s2", "s3"), "classes")

    # Buckets of two classes or more.  The text that others were copied from
    # meets most of them, so the class with the fullest buckets is the centre.
    entries = classes.select("doc_id", F.posexplode("bands").alias("band", "key"))
    shared = entries.groupBy("band", "key").agg(F.count("*").alias("size")).where("size > 1")
    members = scratch.keep(entries.join(shared, ["band", "key"]), "members")
    met = scratch.keep(members.groupBy("doc_id").agg(F.sum("size").alias("met")), "met")
    central = members.join(met, "doc_id").groupBy("band", "key").agg(F.max(F.struct("met", (-F.col("doc_id")).alias("back"))).alias("most"))
    members = members.drop("size").join(central.select("band", "key", (-F.col("most.back")).alias("centre")), ["band", "key"])
    members = scratch.keep(members, "centred")

    signatures = classes.drop("bands")
    texts = docs.join(bounded_broadcast(members.select("doc_id").distinct(), 5_000_000), "doc_id")
    repeats = _repeats(features)
    if repeats:
        texts = texts.groupBy("doc_id").agg(F.max(F.struct(F.length("text"), "text")).alias("t")).select("doc_id", "t.text")
    texts = scratch.keep(texts, "texts")

    # Each class against the centre of its buckets.
    stars = members.where("doc_id <> centre").select(F.col("centre").alias("a"), F.col("doc_id").alias("b")).distinct()
    stars = _agreeing(stars, signatures, percent)
    links = scratch.keep(_confirmed(stars, texts, percent), "links")
    groups = scratch.keep(connected_components(spark, links), "groups")

    # What shares a bucket and is still apart.
    placed = (members.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
              .withColumn("component", F.coalesce("component", "doc_id")))
    mixed = placed.groupBy("band", "key").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y").select("band", "key")
    apart = scratch.keep(placed.join(mixed, ["band", "key"]).select("centre", "doc_id", "component").distinct(), "apart")
    more = scratch.keep(_links_between_components(apart.join(signatures, "doc_id").join(texts, "doc_id"), percent), "more")

    out = features.select("doc_id", "n_shingles")
    if repeats or not more.isEmpty():
        linked = connected_components(spark, groups.select("node", "component").unionAll(more).unionAll(same))
    else:  # a document is in its leader's group
        led = same.join(groups.withColumnRenamed("node", "leader"), "leader", "left")
        linked = groups.unionAll(led.select("doc_id", F.coalesce("component", "leader")))
    out = out.join(linked.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    out = out.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def _repeats(features: DataFrame) -> bool:
    """Whether a doc_id stands on several rows."""
    return not features.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty()


def _agreeing(pairs: DataFrame, signatures: DataFrame, percent: int) -> DataFrame:
    """Pairs whose signatures allow the similarity asked for."""
    a = signatures.select(F.struct(*signatures.columns).alias("a"), F.col("doc_id").alias("a_id"))
    b = signatures.select(F.struct(*signatures.columns).alias("b"), F.col("doc_id").alias("b_id"))
    pairs = pairs.select(F.col("a").alias("a_id"), F.col("b").alias("b_id"))
    return (pairs.join(a, "a_id").join(b, "b_id").where(F.expr(_may_link(percent)))
            .select(F.col("a_id").alias("a"), F.col("b_id").alias("b")))
