"""Mixing sources to target weights by systematic sampling.

Each source has a target number of words.  Within a source every document
expects the same number of copies, target / source size.  These add up along
the source's documents, ordered by size; one random offset is added, and a
document is taken once for each whole number that the sum crosses.  A few
long documents can still move a source's words off its target, so the offset
is the best of a source's 32 evenly spaced ones, counted from a random start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boxscore.llm.scratch import Scratch

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MOST = 3
OFFSETS = 32
PARTS = 128  # of each source and size class; fixed, as the mix depends on it
_BLOCK = ["no_source", "source", "size_class", "part"]


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST) -> DataFrame:
    """Share all words among sources (no_source, source, source_size).

    Sources in order of their name, the missing one last, weigh ``weights``
    in turn.  No target exceeds ``most`` times its source's size; what is
    above goes to the others by weight.  Adds ``target``.
    """
    by_name = Window.orderBy("no_source", "source")
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    weighed = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int")).cast("double"))
    # Full sources come first when sorted by what a unit of weight may get.
    room = F.col("source_size") * most
    order = Window.orderBy(room / F.col("weight"), "no_source", "source")
    before, rest, everything = (order.rowsBetween(*x) for x in (
        (Window.unboundedPreceding, -1), (0, Window.unboundedFollowing), (Window.unboundedPreceding, Window.unboundedFollowing)))
    given = F.coalesce(F.sum(room).over(before), F.lit(0))
    level = (F.sum("source_size").over(everything) - given) / F.sum("weight").over(rest)
    full = weighed.withColumn("level", level).withColumn("full", room / F.col("weight") <= F.col("level"))
    # The level of the first source that isn't full holds for all after it.
    last = F.min(F.when(~F.col("full"), F.struct(room / F.col("weight"), F.col("level").alias("level")))).over(everything)
    target = F.when(F.col("full"), room.cast("double")).otherwise(last["level"] * F.col("weight"))
    return full.withColumn("target", target).drop("weight", "level", "full")


def _planned(spark: SparkSession, docs: DataFrame, keep: dict[str, Column], seed: int) -> DataFrame:
    """``keep`` by its aliases, with size, source_size, target and copies."""
    scratch = Scratch(spark, "mixing")
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    rows = docs.select(
        *(c.alias(name) for name, c in keep.items()), F.col("source").isNull().alias("no_source"), F.coalesce("source", F.lit("")).alias("source"),
        size.alias("size"), F.xxhash64("doc_id", "text").alias("tie"))
    # A source is cut into blocks of documents of about one size, and these
    # into parts, so that a large source is numbered by many tasks.
    rows = rows.withColumns({"size_class": F.floor(F.log2(F.col("size") + 1) * 8).cast("int"), "part": F.pmod("tie", F.lit(PARTS)).cast("int")})
    sizes = scratch.keep(rows.select(*_BLOCK, "size", "tie"), "sizes")
    blocks = sizes.groupBy(*_BLOCK).agg(F.count("*").alias("docs"), F.sum("size").alias("words"))
    blocks = scratch.keep(blocks, "blocks")
    sources = source_targets(blocks.groupBy("no_source", "source").agg(F.sum("words").alias("source_size")))
    sources = sources.withColumn("rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
    earlier = Window.partitionBy("no_source", "source").orderBy("size_class", "part").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(*_BLOCK, F.coalesce(F.sum("docs").over(earlier), F.lit(0)).alias("docs_before")).join(sources, ["no_source", "source"])
    blocks = scratch.keep(blocks, "numbered-blocks")

    def numbered(table: DataFrame) -> DataFrame:
        number = F.row_number().over(Window.partitionBy(*_BLOCK).orderBy("size", "tie"))
        return table.withColumn("number", number).join(blocks, _BLOCK).withColumn("number", F.col("number") + F.col("docs_before"))

    def copies(offset: Column) -> Column:
        crossed = F.floor(F.col("rate") * F.col("number") + offset) - F.floor(F.col("rate") * (F.col("number") - 1) + offset)
        return F.least(crossed, F.ceil("rate"))

    # Offsets of twenty bits, which adding them to a sum does not round away.
    start = F.xxhash64("no_source", "source", F.lit(seed))
    offsets = [F.pmod(start + k * ((1 << 20) // OFFSETS), F.lit(1 << 20)) / (1 << 20) for k in range(OFFSETS)]
    sums = [F.struct(F.abs(F.sum(F.col("size") * copies(x)) - F.first("target")), F.first(x).alias("offset")) for x in offsets]
    best = numbered(sizes).groupBy("no_source", "source").agg(F.array_min(F.array(*sums))["offset"].alias("offset"))
    best = scratch.keep(best, "offsets")
    return (numbered(rows).join(best, ["no_source", "source"]).withColumn("copies", copies(F.col("offset")))
            .drop("number", "docs_before", "tie", "rate", "offset", *_BLOCK))


def mixing_plan(spark: SparkSession, docs: DataFrame, seed: int = 7) -> DataFrame:
    """How often the mix takes each row of ``docs`` (doc_id, source, text;
    other columns are ignored): doc_id, size in words, source_size, target
    and copies.

    Null and empty texts have size 0; their copies add no words.  Rows
    without a source are a source of their own, the last.  Repeated rows each
    count.  The same rows and seed give the same plan on any cluster; an
    empty table gives an empty one.
    """
    return _planned(spark, docs, {"doc_id": F.col("doc_id")}, seed)


def mixed_documents(spark: SparkSession, docs: DataFrame, seed: int = 7) -> DataFrame:
    """The rows of ``docs``, all columns, as often as the mix takes them."""
    kept = {f"kept_{i}": F.col(f"`{name}`") for i, name in enumerate(docs.columns)}
    taken = _planned(spark, docs, kept, seed).where("copies > 0")
    taken = taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return taken.select(*(F.col(old).alias(name) for old, name in zip(kept, docs.columns)))
