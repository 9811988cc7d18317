"""Jobs that publish players: their documents and their history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from boxscore.operators import histories, profiles
from boxscore.operators.merge import run_time
from boxscore.operators.upserts import add_injuries, upsert_players
from boxscore.plans.merges import WholeFeedSources
from boxscore.plans.rollups import season_player_totals
from boxscore.sources.paths import join_path, shared_work_dir
from boxscore.sources.tables import FeedTables
from boxscore.sources.warehouse import Warehouse

PLAYER_HISTORY_SQL = """
WITH s AS (SELECT player_id, season, arg_max_null(team, src_seq) AS team, arg_max(position, src_seq) FILTER (WHERE position IS NOT NULL) AS position
  FROM rosters WHERE player_id IS NOT NULL GROUP BY player_id, season),
k AS (SELECT player_id, season, team, last_value(position IGNORE NULLS) OVER (PARTITION BY player_id ORDER BY season) AS position FROM s),
b AS (SELECT *, row_number() OVER w AS n, lag(team) OVER w AS old_team, lag(position) OVER w AS old_position FROM k WINDOW w AS (PARTITION BY player_id ORDER BY season))
SELECT player_id, season AS valid_from, CAST(lead(season) OVER (PARTITION BY player_id ORDER BY season) - 1 AS INTEGER) AS valid_to, team, position
FROM b WHERE n = 1 OR team IS DISTINCT FROM old_team OR position IS DISTINCT FROM old_position
"""


def player_history(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Write which team and position each player had in which seasons."""
    wh = Warehouse(spark, join_path(work_dir or shared_work_dir(spark, "history"), "warehouse"))
    return wh.write("player_history", histories.player_history(FeedTables(spark, data_dir).rosters()))


def player_profiles(spark: SparkSession, data_dir: str, ts: datetime | None = None, work_dir: str | None = None) -> DataFrame:
    """Write one JSON document per player of the dimension, brought up to date
    with the feeds first; the documents as written."""
    ts, src = run_time(ts), WholeFeedSources(spark, data_dir)
    players = upsert_players(src.tables.prior("dim_player"), src.winners(), ts)
    injuries = add_injuries(src.tables.prior("fact_player_injury"), src.injuries(), ts)
    found = profiles.player_profiles(players.select("player_id", "full_name", "position"), season_player_totals(spark, data_dir), injuries)
    folder = join_path(work_dir or shared_work_dir(spark, "profiles"), "player_profiles")
    found.write.mode("errorifexists").json(folder)
    return spark.read.schema(found.schema).json(folder)
