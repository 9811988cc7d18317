"""One document per player, with everything that is shown about them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEASON = ("season", "games", "pass_yards", "rushing_yards", "rec_yards", "total_tds")
INJURY = ("season", "week", "injury_type", "status")


def player_profiles(players: DataFrame, season_totals: DataFrame, injuries: DataFrame) -> DataFrame:
    """``players`` (player_id, full_name, position) with their seasons and
    distinct injury lines as ordered lists, empty for those without any.

    Both tables shrink to distinct short rows of players who get a document
    before lists are made, so ids shared by a great many lines, such as the
    text of a missing id, never meet in one list.
    """
    ids = players.select("player_id")
    seasons = season_totals.join(ids, "player_id", "left_semi").groupBy("player_id").agg(
        F.sort_array(F.collect_list(F.struct(*SEASON))).alias("seasons"))
    # Missing values come last: whether one is missing is compared before it.
    place = F.struct(*(x for c in INJURY for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))))
    lines = injuries.select("player_id", *INJURY).distinct().join(ids, "player_id", "left_semi").groupBy("player_id").agg(
        F.sort_array(F.collect_list(place)).alias("lines"))
    lines = lines.select("player_id", F.transform("lines", lambda x: F.struct(*(x[c].alias(c) for c in INJURY))).alias("injuries"))
    found = players.join(seasons, "player_id", "left").join(lines, "player_id", "left")
    return found.select("player_id", "full_name", "position", *(F.coalesce(c, F.array()).alias(c) for c in ("seasons", "injuries")))
