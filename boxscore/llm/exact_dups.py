"""Exact duplicates by radix tries.

Texts are dealt by length and content hash.  Each task inserts whole texts
into a compressed radix trie (a Patricia trie over bytes), whose terminal
nodes store the document that owns the text.  A trie that outgrows its memory
hands subtrees back to Spark, which deals them to tasks of their own in the
next pass.  Very frequent texts are first split among tasks; a second trie
then joins their owners.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxscore.llm.scratch import Scratch

SPLIT_ROWS = 1000  # a text with more copies is split among tasks
TRIE_BYTES = 256 << 20
_KEY = ["length", "hash", "part"]
_ROWS = "doc_id long, copies long, length long, hash long, part int, split boolean, text string, sha256 string, owner long, owned long, kept boolean"


class Node:
    __slots__ = ("label", "children", "terminal")

    def __init__(self, label: bytes):
        self.label, self.children, self.terminal = label, {}, None


class Text:
    """The rows that end at a terminal node, and the one that owns them."""

    __slots__ = ("rows", "owner", "copies")

    def __init__(self):
        self.rows, self.owner, self.copies = [], 0, 0

    def add(self, row: tuple, smallest: bool) -> None:
        """``row`` starts with its id and the copies it stands for."""
        kept = self.rows[self.owner][0] if self.rows else None
        if row[0] is not None and (kept is None or (row[0] < kept if smallest else row[0] > kept)):
            self.owner = len(self.rows)
        self.rows.append(row)
        self.copies += row[1]


def _shared(a: bytes, b: bytes, at: int) -> int:
    """Length of the common start of ``a`` and ``b[at:]``."""
    low, high = 0, min(len(a), len(b) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[at + low:at + middle]:
            low = middle
        else:
            high = middle - 1
    return low


class RadixTrie:
    """Byte strings whose common starts are stored once."""

    def __init__(self):
        self.root = Node(b"")
        self.sizes: dict[int, int] = {}  # bytes held below each first byte

    def insert(self, key: bytes) -> Text:
        node, at = self.root, 0
        while at < len(key):
            child = node.children.get(key[at])
            if child is None:
                child = node.children[key[at]] = Node(key[at:])
                self.sizes[key[0]] = self.sizes.get(key[0], 0) + len(key) - at + 200
            elif not key.startswith(child.label, at):
                same = _shared(child.label, key, at)
                upper = node.children[key[at]] = Node(child.label[:same])
                child.label = child.label[same:]
                upper.children[child.label[0]] = child
                child = upper
            at += len(child.label)
            node = child
        if node.terminal is None:
            node.terminal = Text()
        return node.terminal

    def cut(self, first: int) -> Node:
        """Take out the subtree of texts that begin with that byte."""
        del self.sizes[first]
        return self.root.children.pop(first)


def texts_below(node: Node, start: bytes = b"") -> Iterator[tuple[bytes, Text]]:
    """Every text of a subtree with its terminal's content."""
    stack = [(node, start)]
    while stack:
        node, start = stack.pop()
        start += node.label
        if node.terminal is not None:
            yield start, node.terminal
        stack.extend((child, start) for child in node.children.values())


def _find_owners(smallest: bool, most_bytes: int):
    """Put a task's rows through one trie.  Rows come back with their text's
    owner, or without one and with their text if their subtree was handed
    back."""
    names = [x.split()[0] for x in _ROWS.split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.bool_(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.bool_()]

    def batches_of(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for row in rows:
            held.append(row)
            size += len(row[6] or "") + 100
            if size > 16 << 20:
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*held), kinds)], names=names)
                held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*held), kinds)], names=names)

    def handed_back(found: Iterator[tuple[bytes, Text]]) -> Iterator[tuple]:
        for key, text in found:
            for row in text.rows:
                yield (*row, key.decode(), None, None, None, None)

    def owned(found: Iterator[tuple[bytes, Text]]) -> Iterator[tuple]:
        for key, text in found:
            sha256, owner = hashlib.sha256(key).hexdigest(), text.rows[text.owner][0]
            for i, row in enumerate(text.rows):
                # Split texts meet again in a second trie: their owner keeps the text.
                again = key.decode() if row[5] and i == text.owner else None
                yield (*row, again, sha256, owner, text.copies, i == text.owner)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, away = RadixTrie(), set()
        for batch in batches:
            late = []
            for *row, text in zip(*(batch.column(i).to_pylist() for i in range(7))):
                key = text.encode()
                if key and key[0] in away:
                    late.append((*row, text, None, None, None, None))
                else:
                    trie.insert(key).add(tuple(row), smallest)
            yield from batches_of(iter(late))
            while sum(trie.sizes.values()) > most_bytes:
                away.add(first := max(trie.sizes, key=trie.sizes.get))
                yield from batches_of(handed_back(texts_below(trie.cut(first))))
        yield from batches_of(owned(texts_below(trie.root)))

    return run


def _through_tries(scratch: Scratch, rows: DataFrame, name: str, smallest: bool, most_bytes: int) -> DataFrame:
    """Deal rows by length, hash and part to tries until all have an owner."""
    parts = int(scratch.spark.conf.get("spark.sql.shuffle.partitions"))
    done, step = None, 0
    columns = ["doc_id", "copies", *_KEY, "split", "text"]
    while True:
        # Each pass deals finer, down to one text a task.
        dealt = rows.select(*columns).repartition(parts << step, *_KEY) if step else rows.select(*columns).repartition(*_KEY)
        out = scratch.keep(dealt.mapInArrow(_find_owners(smallest, most_bytes << (2 * step)), _ROWS), f"{name}-{step}")
        found = out.where("kept is not null")
        done = found if done is None else done.unionAll(found)
        rows, step = out.where("kept is null"), step + 1
        if rows.isEmpty():
            return done


def exact_duplicates(spark: SparkSession, docs: DataFrame, keep: str = "smallest", split_rows: int = SPLIT_ROWS,
                     trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """Group documents whose texts are equal, byte for byte.

    ``docs`` has doc_id and text; other columns are ignored.  ``keep`` is
    "smallest" or "largest": the doc_id that stays.  Returns one row per row
    of ``docs``: doc_id, keep_id, group_size, kept and text_sha256.  Null
    texts count as empty, and empty texts are equal.  A row without a doc_id
    stays only if its whole group has none.  Of rows that repeat the id that
    stays, one is kept.  An empty table gives an empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be smallest or largest, not {keep}")
    scratch, smallest = Scratch(spark, "exact-duplicates"), keep == "smallest"
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumns({"copies": F.lit(1).cast("long"), "length": F.octet_length("text").cast("long"), "hash": F.xxhash64("text")})
    often = rows.groupBy("length", "hash").count().where(F.col("count") > split_rows)
    often = scratch.keep(often.select("length", "hash", F.ceil(F.col("count") / split_rows).alias("parts")), "often")
    part = F.coalesce(F.pmod(F.xxhash64("doc_id"), "parts"), F.lit(0)).cast("int")
    rows = rows.join(often, ["length", "hash"], "left").withColumns({"part": part, "split": F.col("parts").isNotNull()})
    first = _through_tries(scratch, rows, "texts", smallest, trie_bytes)

    # Owners of a split text: one per part, so a text has few.
    owners = first.where("split and kept").select("doc_id", F.col("owned").alias("copies"), "length", "hash", "part", "text")
    joint = owners.withColumns({"part": F.lit(0), "split": F.lit(False)})
    joint = _through_tries(scratch, joint, "owners", smallest, trie_bytes)
    joint = joint.groupBy("length", "hash", "sha256").agg(F.first("owner").alias("joint_owner"), F.first("owned").alias("joint_size"))
    out = first.join(joint, ["length", "hash", "sha256"], "left")
    keep_id, size = F.when(F.col("split"), F.col("joint_owner")).otherwise(F.col("owner")), F.coalesce("joint_size", "owned")
    return out.select(
        "doc_id", keep_id.alias("keep_id"), size.alias("group_size"),
        (F.col("kept") & F.col("doc_id").eqNullSafe(keep_id)).alias("kept"), F.col("sha256").alias("text_sha256"))
