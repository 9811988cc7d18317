"""Filling what the load leaves NULL in the player-game fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxscore.functions import date_to_key
from boxscore.operators.stats import ROLES


def credited_teams(plays: DataFrame) -> DataFrame:
    """(game_id, player_id, team): whom each player played for in a game.

    That is the team in possession on most plays that credit them; a play
    counts once even if it credits a player in two roles, and of equally
    frequent teams the first in text order wins.
    """
    ids = ", ".join(f"CASE WHEN coalesce(`{r.flag}` = 1, false) THEN `{r.id_column}` END" for r in ROLES)
    credits = (plays.where("game_id IS NOT NULL AND posteam IS NOT NULL")
               .selectExpr("game_id", "posteam", f"explode(array_distinct(array({ids}))) AS player_id").where("player_id IS NOT NULL"))
    votes = credits.groupBy("game_id", "player_id", "posteam").agg(F.count("*").alias("n"))
    most = votes.groupBy("game_id", "player_id").agg(F.min(F.struct((-F.col("n")).alias("n"), "posteam")).alias("most"))
    return most.select("game_id", "player_id", F.col("most.posteam").alias("team"))


def complete_player_games(fact: DataFrame, plays: DataFrame, games: DataFrame, teams: DataFrame) -> DataFrame:
    """``fact`` with NULL dates, teams and opponents filled in where the feeds
    tell them; ``games`` and ``teams`` are the dimensions.  Stored values and
    all other columns stay."""
    ids = teams.select(F.col("abbreviation").alias("team"), F.col("team_id").alias("_team"))
    own = credited_teams(plays).join(ids, "team").drop("team")
    days = games.select("game_id", date_to_key("game_date").alias("_day"), "home_team_id", "away_team_id")
    team = F.coalesce("team_id", "_team")
    other = F.when(team == F.col("home_team_id"), F.col("away_team_id")).when(team == F.col("away_team_id"), F.col("home_team_id"))
    filled = {"team_id": team, "opponent_team_id": F.coalesce("opponent_team_id", other), "date_key": F.coalesce("date_key", "_day")}
    found = fact.join(own, ["game_id", "player_id"], "left").join(days, "game_id", "left")
    return found.select(*(filled[c].alias(c) if c in filled else F.col(c) for c in fact.columns))


def complete_players(players: DataFrame, rosters: DataFrame, teams: DataFrame) -> DataFrame:
    """The player dimension with height, weight and current team from the
    rosters; ``teams`` is the team dimension.

    Each of the three comes from the newest roster line that has it, converted
    from inches and pounds.  Where no line has one, the stored value stays, as
    do all other columns.
    """
    ids = teams.select(F.col("abbreviation").alias("team"), F.col("team_id").alias("current_team_id"))
    metric = {"height_cm": "CAST(round(height * 2.54BD) AS INT)", "weight_kg": "CAST(round(weight * 0.45359237BD) AS INT)"}
    lines = rosters.where("player_id IS NOT NULL").join(ids, "team", "left").withColumns({name: F.expr(x) for name, x in metric.items()})

    def newest(name: str):
        return F.max_by(name, F.when(F.col(name).isNotNull(), F.struct("season", "src_seq", name))).alias(f"_{name}")

    told = (*metric, "current_team_id")
    found = players.join(lines.groupBy("player_id").agg(*map(newest, told)), "player_id", "left")
    return found.select(*(F.coalesce(f"_{c}", c).alias(c) if c in told else F.col(c) for c in players.columns))
