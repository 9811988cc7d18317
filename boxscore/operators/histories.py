"""Players over time: team and position history, and injury facts without
what faulty loads left in them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxscore.operators.upserts import INJURY_KEY

NO_PLAYER = ("None", "nan")  # missing ids as earlier loads stored them


def player_history(rosters: DataFrame) -> DataFrame:
    """One row per player and run of seasons with one team and position.

    A season counts with its last roster line; a missing position is that of
    the line before.  Seasons that do not list the player break no run, and a
    run lasts until the next one begins (``valid_to`` NULL: until now).  Lines
    shrink to one row per player and season before they are ordered.
    """
    place = F.struct("src_seq", "team", "position")
    seasons = rosters.where("player_id IS NOT NULL").groupBy("player_id", "season").agg(
        F.max_by("team", place).alias("team"), F.max_by("position", F.when(F.col("position").isNotNull(), place)).alias("position"))
    by_season = Window.partitionBy("player_id").orderBy("season")
    known = seasons.withColumn("position", F.last("position", ignorenulls=True).over(by_season))
    now, before = F.struct("team", "position"), F.lag(F.struct("team", "position")).over(by_season)
    starts = known.withColumn("_starts", before.isNull() | ~now.eqNullSafe(before)).where("_starts")
    until = (F.lead("season").over(by_season) - 1).cast("int")
    return starts.select("player_id", F.col("season").cast("int").alias("valid_from"), until.alias("valid_to"), "team", "position")


def sorted_out_injuries(fact: DataFrame) -> DataFrame:
    """Every row of the injury fact with a ``reason`` to remove it, NULL for
    those that stay.

    'no_player' rows carry the text of a missing id; a 'repeat' has an earlier
    copy, alike in all but ``created_at``.  Copies are counted where they lie
    and only then ordered, so a line stored very often is no load for one task.
    """
    counted = fact.groupBy(*INJURY_KEY, "created_at").agg(F.count("*").alias("copies"))
    order = Window.partitionBy(*INJURY_KEY).orderBy(F.asc_nulls_last("created_at"))
    nobody = F.coalesce(F.col("player_id").isin(*NO_PLAYER), F.lit(False))
    counted = counted.withColumn("stays", F.when(~nobody & (F.row_number().over(order) == 1), 1).otherwise(0))
    reasons = F.array(F.struct(F.col("stays").alias("n"), F.lit(None).cast("string").alias("reason")),
                      F.struct((F.col("copies") - F.col("stays")).cast("int").alias("n"), F.when(nobody, "no_player").otherwise("repeat").alias("reason")))
    split = counted.withColumn("r", F.explode(reasons)).where("r.n > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), "r.n")))
    return split.select(*fact.columns, "r.reason")
