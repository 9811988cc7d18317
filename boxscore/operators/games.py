"""Game-level tables from the schedule feed: latest versions, results, the
game, team and date dimensions and the team-game fact.

The schedule has one row per game plus re-sends, and the team list is a
fixed reference table of a few dozen rows: lookups against it are broadcast
joins whose size does not grow with the data.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxscore.functions import date_to_key, is_one, nan_to_null
from boxscore.operators.merge import ts_literal
from boxscore.operators.sizing import bounded_broadcast
from boxscore.schemas import DIM_DATE, DIM_GAME, DIM_TEAM, FACT_TEAM_GAME

def latest_schedule(schedules: DataFrame) -> DataFrame:
    """One row per game_id: the row with the latest ``updated_at``.

    Rows equal in (game_id, updated_at) are identical copies, so any of them
    will do; ``max_by`` over a struct is a plain aggregate with map-side
    reduction.
    """
    cols = [c for c in schedules.columns if c != "game_id"]
    packed = F.max_by(F.struct(*cols), F.col("updated_at")).alias("_s")
    return schedules.groupBy("game_id").agg(packed).select("game_id", *[f"_s.{c}" for c in cols])


def game_results(schedules: DataFrame) -> DataFrame:
    """Winner, loser and margin of each final game (latest schedule row).
    A tie has no winner or loser."""
    g = latest_schedule(schedules).where(F.col("game_status") == "final")
    home_won = F.col("home_score") > F.col("away_score")
    away_won = F.col("away_score") > F.col("home_score")
    return g.select(
        "game_id",
        F.col("season").cast("int").alias("season"),
        F.col("week").cast("int").alias("week"),
        F.when(home_won, F.col("home_team")).when(away_won, F.col("away_team")).alias("winner"),
        F.when(home_won, F.col("away_team")).when(away_won, F.col("home_team")).alias("loser"),
        F.abs(F.col("home_score") - F.col("away_score")).cast("int").alias("margin"),
        (F.col("home_score") == F.col("away_score")).alias("tie"),
    )


def team_dimension(teams: DataFrame) -> DataFrame:
    """The team reference table typed as the team dimension declares."""
    renamed = teams.withColumnRenamed("team_abbr", "abbreviation")
    return renamed.select(*[F.col(c.name).cast(c.dtype.simpleString()).alias(c.name) for c in DIM_TEAM.columns])


def _team_ids(teams: DataFrame) -> DataFrame:
    return bounded_broadcast(teams.select("team_abbr", "team_id"))


def game_dimension(schedules: DataFrame, teams: DataFrame, ts: datetime) -> DataFrame:
    """One row per game from its latest schedule row, with team ids."""
    g = latest_schedule(schedules)
    ids = _team_ids(teams)
    home = ids.select(F.col("team_abbr").alias("home_team"), F.col("team_id").alias("home_team_id"))
    away = ids.select(F.col("team_abbr").alias("away_team"), F.col("team_id").alias("away_team_id"))
    joined = g.join(home, "home_team", "left").join(away, "away_team", "left")
    values = {
        "game_id": F.col("game_id"), "season": F.col("season"), "week": F.col("week"),
        "game_date": F.col("gameday"), "home_team_id": F.col("home_team_id"),
        "away_team_id": F.col("away_team_id"), "home_score": F.col("home_score"),
        "away_score": F.col("away_score"), "status": F.col("game_status"),
        "venue": F.col("stadium"), "created_at": ts_literal(ts),
    }
    return joined.select(*[values[c.name].cast(c.dtype.simpleString()).alias(c.name) for c in DIM_GAME.columns])


def possession_times(drives: DataFrame) -> DataFrame:
    """(game_id, team, time_of_possession_sec, drives, unreadable) from the
    latest version of each drive.

    A time is minutes and seconds, such as 3:07; a team without a readable one
    has NULL seconds.  An unreadable latest version counts as such: the one it
    replaced was wrong.
    """
    latest = drives.groupBy("game_id", "drive").agg(F.max_by(F.struct("posteam", F.trim("time_of_possession").alias("time")), "ingested_at").alias("d"))
    minutes, seconds = (F.split("d.time", ":")[i].try_cast("int") for i in (0, 1))
    length = F.when(F.col("d.time").rlike("^[0-9]+:[0-5][0-9]$"), minutes * 60 + seconds)
    known = latest.where("d.posteam IS NOT NULL").select("game_id", F.col("d.posteam").alias("team"), length.alias("length"))
    return known.groupBy("game_id", "team").agg(
        F.sum("length").cast("int").alias("time_of_possession_sec"), F.count("*").alias("drives"), F.count(F.when(F.col("length").isNull(), 1)).alias("unreadable"))


def team_game_facts(plays: DataFrame, schedules: DataFrame, teams: DataFrame, ts: datetime, drives: DataFrame | None = None) -> DataFrame:
    """Two rows per final game, one per team: yards from that team's plays,
    points from the schedule.

    Plays are summed per (game_id, posteam) before meeting the schedule, so
    the join sees one row per game and team.  Turnovers count the team's
    interceptions thrown and fumbles lost; possession time comes from
    ``drives`` and stays NULL without them.
    """
    g = latest_schedule(schedules).where(F.col("game_status") == "final")
    sides = g.select(
        "game_id", "gameday",
        F.explode(F.array(
            F.struct(F.col("home_team").alias("team"), F.col("away_team").alias("opp"),
                     F.col("home_score").alias("pf"), F.col("away_score").alias("pa")),
            F.struct(F.col("away_team").alias("team"), F.col("home_team").alias("opp"),
                     F.col("away_score").alias("pf"), F.col("home_score").alias("pa")),
        )).alias("s"),
    ).select("game_id", "gameday", "s.*")
    yards = (
        plays.where(F.col("game_id").isNotNull() & F.col("posteam").isNotNull())
        .groupBy("game_id", F.col("posteam").alias("team"))
        .agg(
            F.coalesce(F.sum(F.when(is_one("pass_attempt"), nan_to_null("passing_yards"))), F.lit(0.0))
            .alias("passing_yards"),
            F.coalesce(F.sum(F.when(is_one("rush_attempt"), nan_to_null("rushing_yards"))), F.lit(0.0))
            .alias("rushing_yards"),
            F.coalesce(F.sum(nan_to_null("interception")), F.lit(0.0)).alias("_int"),
            F.coalesce(F.sum(nan_to_null("fumble_lost")), F.lit(0.0)).alias("_fl"),
        )
    )
    ids = _team_ids(teams)
    own = ids.select(F.col("team_abbr").alias("team"), F.col("team_id"))
    opp = ids.select(F.col("team_abbr").alias("opp"), F.col("team_id").alias("opponent_team_id"))
    if drives is not None:
        sides = sides.join(possession_times(drives).select("game_id", "team", "time_of_possession_sec"), ["game_id", "team"], "left")
    j = sides.join(yards, ["game_id", "team"], "left").join(own, "team", "left").join(opp, "opp", "left")
    pass_y = F.coalesce(F.col("passing_yards"), F.lit(0.0))
    rush_y = F.coalesce(F.col("rushing_yards"), F.lit(0.0))
    stamp = ts_literal(ts)
    values = {
        "game_id": F.col("game_id"), "team_id": F.col("team_id"),
        "opponent_team_id": F.col("opponent_team_id"), "date_key": date_to_key("gameday"),
        "total_yards": pass_y + rush_y, "passing_yards": pass_y, "rushing_yards": rush_y,
        "points_scored": F.col("pf"), "points_allowed": F.col("pa"),
        "turnovers": F.coalesce(F.col("_int"), F.lit(0.0)) + F.coalesce(F.col("_fl"), F.lit(0.0)),
        "time_of_possession_sec": F.lit(None) if drives is None else F.col("time_of_possession_sec"),
        "win_flag": F.when(F.col("pf") > F.col("pa"), 1).otherwise(0),
        "created_at": stamp, "updated_at": stamp,
    }
    return j.select(*[values[c.name].cast(c.dtype.simpleString()).alias(c.name) for c in FACT_TEAM_GAME.columns])


def date_dimension(schedules: DataFrame) -> DataFrame:
    """Every calendar day from the earliest to the latest gameday.

    ``weekday`` is ISO numbering (Monday 1 .. Sunday 7).  ``season`` follows
    the league calendar: a season starts in late summer and ends the next
    February, so January and February dates belong to the previous year's
    season.  ``is_playoffs`` is 1 from the season's first playoff game
    (week 19 or later) to its last scheduled game.
    """
    bounds = schedules.agg(F.min("gameday").alias("lo"), F.max("gameday").alias("hi"))
    # The span is bounded by the calendar (about 365 rows per season).
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    d = F.col("date")
    season_of_day = F.when(F.month(d) >= 3, F.year(d)).otherwise(F.year(d) - 1)
    playoffs = schedules.groupBy(F.col("season").alias("_season")).agg(
        F.min(F.when(F.col("week") >= 19, F.col("gameday"))).alias("playoff_day"),
        F.max("gameday").alias("last_day"),
    )
    # One row per season; broadcast once a count confirms it is small.
    labelled = days.withColumn("_season", season_of_day).join(bounded_broadcast(playoffs), "_season", "left")
    dow = F.dayofweek(d)  # Sunday 1 .. Saturday 7
    values = {
        "date_key": date_to_key(d), "date": d, "year": F.year(d), "month": F.month(d),
        "day": F.dayofmonth(d), "weekday": ((dow + 5) % 7) + 1,
        "is_weekend": F.when(dow.isin(1, 7), 1).otherwise(0),
        "season": F.col("_season").cast("string"),
        "is_playoffs": F.when((d >= F.col("playoff_day")) & (d <= F.col("last_day")), 1).otherwise(0),
    }
    return labelled.select(*[values[c.name].cast(c.dtype.simpleString()).alias(c.name) for c in DIM_DATE.columns])


def team_season_standings(schedules: DataFrame) -> DataFrame:
    """Per (season, team) over final games (latest schedule rows): games,
    wins, losses, ties, points for and against.  Each game gives one row per
    side before grouping."""
    g = latest_schedule(schedules).where(F.col("game_status") == "final")
    sides = g.select(
        "season",
        F.explode(F.array(
            F.struct(F.col("home_team").alias("team"), F.col("home_score").alias("pf"),
                     F.col("away_score").alias("pa")),
            F.struct(F.col("away_team").alias("team"), F.col("away_score").alias("pf"),
                     F.col("home_score").alias("pa")),
        )).alias("s"),
    ).select("season", "s.*")
    return sides.groupBy(F.col("season").cast("int").alias("season"), "team").agg(
        F.count(F.lit(1)).alias("games"),
        F.count(F.when(F.col("pf") > F.col("pa"), 1)).alias("wins"),
        F.count(F.when(F.col("pf") < F.col("pa"), 1)).alias("losses"),
        F.count(F.when(F.col("pf") == F.col("pa"), 1)).alias("ties"),
        F.coalesce(F.sum("pf"), F.lit(0)).cast("bigint").alias("points_for"),
        F.coalesce(F.sum("pa"), F.lit(0)).cast("bigint").alias("points_against"),
    )
