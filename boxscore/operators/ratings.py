"""Team ratings from scoring margins, corrected for the opponents met."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxscore.operators.games import latest_schedule

RATINGS = "season int, team string, games bigint, margin_avg double, opponents_avg double, rating double"


def solved_season(meetings: pd.DataFrame) -> pd.DataFrame:
    """Ratings of one season's teams from ``meetings`` (season, team, opponent,
    games, margin: one row per ordered pair of teams that met).

    A team's games times its rating, less its opponents' ratings, is its total
    margin.  Teams linked by games share one free constant; the solution of
    least length is the one in which each such group averages 0.
    """
    teams, place = np.unique(meetings[["team", "opponent"]].to_numpy(str), return_inverse=True)
    own, other = place.reshape(-1, 2).T
    games, margin = (np.bincount(own, meetings[c], len(teams)) for c in ("games", "margin"))
    system = np.diag(games)
    np.subtract.at(system, (own, other), meetings["games"].to_numpy(float))
    rating = np.linalg.lstsq(system, margin, rcond=1e-10)[0]
    average = margin / games
    return pd.DataFrame({"season": meetings["season"].iat[0], "team": teams, "games": games.astype("int64"), "margin_avg": average,
                         "opponents_avg": rating - average, "rating": rating})


def team_ratings(schedules: DataFrame) -> DataFrame:
    """One row per season and team: games, average margin, average rating of
    its opponents, and its rating, which is the sum of these two.

    Final games with both scores count, playoffs too.  Games are summed per
    pair of teams first, so a season reaches its task as one row for each pair
    that met, however many games there are.
    """
    played = latest_schedule(schedules).where(
        "game_id IS NOT NULL AND game_status = 'final' AND home_score IS NOT NULL AND away_score IS NOT NULL AND home_team != away_team")

    def side(own: str, other: str):
        return F.struct(F.col(f"{own}_team").alias("team"), F.col(f"{other}_team").alias("opponent"),
                        (F.col(f"{own}_score") - F.col(f"{other}_score")).alias("margin"))

    sides = played.select(F.col("season").cast("int").alias("season"), F.explode(F.array(side("home", "away"), side("away", "home"))).alias("s"))
    meetings = sides.groupBy("season", "s.team", "s.opponent").agg(F.count("*").alias("games"), F.sum("s.margin").alias("margin"))
    return meetings.groupBy("season").applyInPandas(solved_season, RATINGS)
