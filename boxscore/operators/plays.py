"""Play feed hygiene: re-sent plays, corrections and unscheduled games.

The feed re-sends some plays verbatim and sends corrected versions of others
later (same game_id and play_id, later ``ingested_at``), about one play in a
hundred.  The repeated play keys are found on the two key columns alone;
only those plays are then grouped as whole rows, and their identical copies
collapse in map-side partial aggregates, so even a play delivered a huge
number of times never reaches one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PLAY_KEY = ["game_id", "play_id"]


def distinct_versions(plays: DataFrame) -> DataFrame:
    """Distinct rows with their number of copies.  Copies of a row collapse
    in the map-side partial aggregate, so a play re-sent any number of times
    reaches the shuffle at most once per input split."""
    return plays.groupBy(*plays.columns).agg(F.count(F.lit(1)).alias("_copies"))


def latest_play_versions(plays: DataFrame) -> DataFrame:
    """Keep the latest delivered version of each play.

    For each (game_id, play_id): the rows with the largest ``ingested_at``,
    then one row per distinct row (NULL equal to NULL, NaN equal to NaN, as
    Spark's grouping compares them).  Rows with a NULL game_id are kept, one
    per distinct row.

    One scan and two shuffles at any size: copies collapse first, then each
    play's versions are ranked.
    """
    newest = Window.partitionBy(*PLAY_KEY).orderBy(F.col("ingested_at").desc())
    ranked = plays.distinct().withColumn("_rank", F.rank().over(newest))
    return ranked.where(F.col("game_id").isNull() | (F.col("_rank") == 1)).select(*plays.columns)


def duplicate_plays_report(plays: DataFrame) -> DataFrame:
    """(game_id, play_id) delivered more than once: copies, distinct
    versions, first and last ``ingested_at``.  NULL game ids are skipped.

    Identical copies collapse into versions, then versions into play keys,
    each with map-side partials."""
    versions = distinct_versions(plays.where(F.col("game_id").isNotNull()))
    return versions.groupBy(*PLAY_KEY).agg(
        F.sum("_copies").cast("bigint").alias("copies"),
        F.count(F.lit(1)).alias("versions"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    ).where("copies > 1")


def plays_without_schedule(plays: DataFrame, schedules: DataFrame) -> DataFrame:
    """Non-NULL play game ids the schedule does not carry, with their play
    counts.  Plays are counted per game first (partial aggregation), so the
    anti join sees one row per game."""
    per_game = (
        plays.where(F.col("game_id").isNotNull())
        .groupBy("game_id")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    known = schedules.select("game_id").where(F.col("game_id").isNotNull()).distinct()
    return per_game.join(known, "game_id", "left_anti")
