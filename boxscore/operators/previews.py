"""What was known before a game: player form and team records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxscore.functions import text_to_number
from boxscore.operators.games import latest_schedule

FORM_GAMES = 5
FORM_AVERAGES = {"pass_yards_avg": "pass_yards", "rush_yards_avg": "rushing_yards", "rec_yards_avg": "rec_yards", "total_tds_avg": "total_tds"}


def player_form(player_games: DataFrame, games: int = FORM_GAMES) -> DataFrame:
    """Each player's averages over up to ``games`` games before each game.

    ``player_games`` has one row per game and player with its ``date_key``;
    rows without one are left out.  The window ends before the row itself, so
    a game never counts towards its own form, and a player's rows are few
    however many plays credit them.
    """
    before = Window.partitionBy("player_id").orderBy("date_key", "game_id").rowsBetween(-games, -1)
    averages = [F.avg(source).over(before).alias(name) for name, source in FORM_AVERAGES.items()]
    dated = player_games.where("date_key IS NOT NULL")
    return dated.select("game_id", "player_id", "date_key", F.count("*").over(before).cast("int").alias("games"), *averages)


def players_out(reports: DataFrame) -> DataFrame:
    """Players ruled out per season, week and team, each counted once."""
    out = reports.where("status = 'Out' AND player_id IS NOT NULL")
    return (
        out.select(text_to_number("season").alias("season"), text_to_number("week").alias("week"), "team", "player_id")
        .groupBy("season", "week", "team").agg(F.countDistinct("player_id").alias("players_out"))
    )


def game_preview(schedules: DataFrame, reports: DataFrame) -> DataFrame:
    """Two rows per scheduled game, one per team: its record and scoring
    averages over earlier days of the season, and its players ruled out.

    The running sums end the day before the game, so neither the game's own
    score nor others of that day count.
    """
    def side(own: str, other: str):
        return F.struct(F.col(f"{own}_team").alias("team"), F.col(f"{other}_team").alias("opponent"),
                        F.col(f"{own}_score").alias("own"), F.col(f"{other}_score").alias("other"))

    sides = latest_schedule(schedules).withColumn("s", F.explode(F.array(side("home", "away"), side("away", "home"))))
    sides = sides.select("game_id", "season", "week", "gameday", "s.team", "s.opponent", "s.own", "s.other",
                         F.expr("game_status <=> 'final' AND s.own IS NOT NULL AND s.other IS NOT NULL").alias("played"))
    before = Window.partitionBy("season", "team").orderBy(F.unix_date("gameday")).rangeBetween(Window.unboundedPreceding, -1)

    def count(condition: str):
        return F.count(F.when(F.expr(f"played AND {condition}"), 1)).over(before)

    def average(score: str):
        return F.avg(F.when(F.col("played"), F.col(score))).over(before)

    records = sides.select(
        "game_id", "team", "opponent", F.col("season").cast("int").alias("season"), F.col("week").cast("int").alias("week"),
        count("true").alias("games"), count("own > other").alias("wins"), count("own < other").alias("losses"), count("own = other").alias("ties"),
        average("own").alias("points_for_avg"), average("other").alias("points_against_avg"))
    out = players_out(reports)
    return records.join(out, ["season", "week", "team"], "left").select(
        "game_id", "team", "opponent", records["season"], records["week"], "games", "wins", "losses", "ties",
        "points_for_avg", "points_against_avg", F.coalesce("players_out", F.lit(0)).alias("players_out"))
