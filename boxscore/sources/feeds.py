"""Reading the raw feeds and landing them as season-partitioned Parquet.

A feed folder holds one Parquet dataset per feed (``plays.parquet``,
``rosters.parquet``, ...).  Feeds are read with their declared schema so a
changed upstream type is caught at the scan rather than deep in a job.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField, StructType

from boxscore import schemas
from boxscore.functions import text_to_number
from boxscore.sources.paths import join_path, path_exists

log = logging.getLogger(__name__)


class MissingInputError(FileNotFoundError):
    """A required input (a feed, or one season of it) is absent."""


def read_table(spark: SparkSession, folder: str, name: str,
               schema: StructType | None = None, required: Sequence[str] = ()) -> DataFrame:
    """Read ``<folder>/<name>.parquet``.

    With a ``schema`` the scan uses it, so column types are those declared
    (Parquet columns of another type fail the scan).  Columns listed in
    ``required`` must be present in the files: Spark would otherwise fill a
    declared but absent column with NULLs.
    """
    path = join_path(folder, f"{name}.parquet")
    if not path_exists(spark, path):
        raise MissingInputError(f"input {name} not found at {path}")
    if schema is None:
        return spark.read.parquet(path)
    if required:
        present = set(spark.read.parquet(path).columns)
        missing = [c for c in required if c not in present]
        if missing:
            raise MissingInputError(f"input {name} lacks columns {missing}")
    return spark.read.schema(schema).parquet(path)


def read_feed(spark: SparkSession, folder: str, name: str, required: Sequence[str] = ()) -> DataFrame:
    """Read one raw feed with its declared schema."""
    return read_table(spark, folder, name, schemas.FEEDS[name], required)


def absent_columns(spark: SparkSession, folder: str, required: dict[str, Sequence[str]]) -> list[str]:
    """Every listed column, as ``feed.column``, that a feed's files lack."""
    out = []
    for name, columns in required.items():
        present = read_table(spark, folder, name).columns
        out += [f"{name}.{c}" for c in columns if c not in present]
    return out


def only_delivered(feed: DataFrame, folder: str, name: str) -> DataFrame:
    """``feed`` without the columns that its files lack, which its declared
    schema shows full of NULLs."""
    present = read_table(feed.sparkSession, folder, name).columns
    return feed.select(*(c for c in feed.columns if c in present))


def lacks_column(spark: SparkSession, folder: str, name: str, column: str) -> bool:
    """Whether a feed's files have no such column (the declared schema would
    show it full of NULLs)."""
    return column not in spark.read.parquet(join_path(folder, f"{name}.parquet")).columns


def downcast_floats(df: DataFrame) -> DataFrame:
    """Cast every double column to float (nearest float value; NaN and NULL
    are kept), leaving every other column, and the column order, alone."""
    return df.select(
        [
            F.col(f.name).cast("float").alias(f.name) if isinstance(f.dataType, DoubleType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def narrowed(schema: StructType) -> StructType:
    """``schema`` with every double field as float."""
    return StructType([
        StructField(f.name, FloatType(), f.nullable) if isinstance(f.dataType, DoubleType) else f
        for f in schema.fields
    ])


def load_season(season: str, fallback: int) -> Column:
    """Season number of an injury line (column ``season``): the text's value,
    truncated toward zero, when it reads as a decimal number; otherwise
    ``fallback``.  A number too large for a season gives NULL, so its line
    belongs to no season rather than to the fallback one."""
    number = text_to_number(season)
    return F.when(number.isNull(), F.lit(fallback)).when(F.abs(number) < 1e9, number.cast("int")).cast("int")


def clear_partition(df: DataFrame, out_dir: str, partition_col: str, value: int) -> None:
    """Leave one partition of a dataset without rows.  A dynamic overwrite
    touches only partitions it has rows for, so an empty one is written on
    its own."""
    empty = df.sparkSession.createDataFrame([], df.drop(partition_col).schema)
    empty.write.mode("overwrite").parquet(join_path(out_dir, f"{partition_col}={int(value)}"))


def land(df: DataFrame, out_dir: str, partition_col: str, values: Iterable[int]) -> DataFrame:
    """Write ``df`` rows whose ``partition_col`` is in ``values`` as Parquet
    partitioned by that column, replacing only those partitions.  A season the
    feed no longer has ends up without rows.

    Dynamic partition overwrite leaves partitions of other values untouched,
    so landing one season never disturbs another.  Returns the landed data
    read back.
    """
    values = sorted(set(int(v) for v in values))
    if not values:
        raise ValueError("no seasons requested")
    spark = df.sparkSession
    subset = df.where(F.col(partition_col).isin(values))
    landed_before = {v for v in values if path_exists(spark, join_path(out_dir, f"{partition_col}={v}"))}
    if landed_before:
        landed_before -= {r[0] for r in subset.select(partition_col).distinct().collect()}
    # A rebalance on the partition column groups each season's rows into
    # files of the advisory size: AQE splits a large season over many tasks
    # (a plain repartition by season would send a whole season to one task)
    # and merges small ones, so no season lands as one huge or many tiny files.
    (
        subset.hint("rebalance", partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(out_dir)
    )
    for gone in landed_before:
        clear_partition(df, out_dir, partition_col, gone)
    # Read back with the source's schema: types stay as declared and a
    # landing that wrote no rows reads as empty instead of failing inference.
    landed = spark.read.schema(df.schema).parquet(out_dir).where(F.col(partition_col).isin(values))
    return landed.select(*df.columns)


def ingest_plays(spark: SparkSession, feed_dir: str, out_dir: str, seasons: Iterable[int]) -> DataFrame:
    """Land the requested seasons of the play feed, narrowing doubles to float."""
    plays = read_feed(spark, feed_dir, "plays", required=("season",))
    return land(downcast_floats(plays), out_dir, "season", seasons)


def ingest_rosters(spark: SparkSession, feed_dir: str, out_dir: str, seasons: Iterable[int]) -> DataFrame:
    """Land the requested seasons of the roster feed.

    ``src_seq`` (the feed's line order) is a column of the feed and lands
    unchanged; later steps pick a player's winning version by it.  A column
    that the feed lacks stays absent, so that a load leaves it alone.
    """
    rosters = read_feed(spark, feed_dir, "rosters", required=("season", "src_seq"))
    return land(only_delivered(rosters, feed_dir, "rosters"), out_dir, "season", seasons)


def ingest_injuries(spark: SparkSession, feed_dir: str, out_dir: str, seasons: Sequence[int]) -> DataFrame:
    """Land injury lines by a ``load_season`` that tolerates junk season text.

    ``season`` stays text; ``load_season`` is its numeric value, or the first
    requested season when the text is not a number.
    """
    seasons = list(seasons)
    injuries = read_feed(spark, feed_dir, "injury_reports", required=("season",))
    with_load = injuries.withColumn("load_season", load_season("season", int(seasons[0])))
    return land(with_load, out_dir, "load_season", seasons)


def season_scan(spark: SparkSession, landed_dir: str, season: int, required: bool,
                partition_col: str = "season", schema: StructType | None = None,
                allow_empty: bool = False) -> DataFrame:
    """Read one season of a landed feed.

    Only the season's partition is read.  An
    absent season, or one without rows unless ``allow_empty``, counts as missing: when ``required`` the call raises
    :class:`MissingInputError`; otherwise it logs the skip and returns an empty
    frame with ``schema`` (or the landed data's schema, when it has any).
    """
    part_dir = join_path(landed_dir, f"{partition_col}={int(season)}")
    part = None
    if path_exists(spark, part_dir):
        # Seasons may differ in their columns, so only this one's files are read.
        part = spark.read.option("basePath", landed_dir).parquet(part_dir).where(F.col(partition_col) == int(season))
    if part is not None and (allow_empty or not part.isEmpty()):
        return part.select(*schema.fieldNames()) if schema is not None else part
    if required:
        raise MissingInputError(f"season {season} not landed in {landed_dir}")
    log.warning("optional input %s has no season %s; skipped", landed_dir, season)
    if schema is None:
        try:
            schema = spark.read.parquet(landed_dir).schema
        except Exception as e:
            raise MissingInputError(f"nothing landed in {landed_dir} and no schema given") from e
    return spark.createDataFrame([], schema)
