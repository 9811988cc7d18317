"""Read jobs against the stored warehouse tables (the earlier-load state in
a feed folder): leaders, game logs, box scores, date ranges, player and
injury lookups, and the clustered rewrite that makes them skip data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxscore.operators import lookups
from boxscore.sources.paths import join_path, shared_work_dir
from boxscore.sources.tables import FeedTables
from boxscore.sources.warehouse import Warehouse

_LOG_COLS = ("game_id, player_id, date_key, pass_attempts, pass_completions, pass_yards, pass_tds, "
             "interception, rush_attempts, rush_yards, rush_tds, receptions, rec_yards, rec_tds, "
             "total_tds, fumbles")

YARDAGE_LEADERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY pass_yards DESC, rush_yards DESC, rec_yards DESC,
    game_id COLLATE "C", player_id COLLATE "C") AS INTEGER) AS rank,
  game_id, player_id, pass_yards, rush_yards, rec_yards
FROM prior_player_games
ORDER BY rank LIMIT 10
"""

PLAYER_GAME_LOG_SQL = f"SELECT {_LOG_COLS} FROM prior_player_games WHERE player_id = 'P00-900001'"

GAME_BOX_SCORE_SQL = f"""
SELECT {_LOG_COLS} FROM prior_player_games
WHERE game_id = (SELECT min(game_id COLLATE "C") FROM prior_player_games)
"""

PLAYER_GAMES_BY_DATE_RANGE_SQL = f"""
SELECT {_LOG_COLS} FROM prior_player_games WHERE date_key BETWEEN 20230101 AND 20231231
"""

PLAYERS_BY_SURNAME_SQL = """
WITH c AS (SELECT last_name, count(*) AS n FROM prior_players WHERE last_name IS NOT NULL GROUP BY last_name),
top AS (SELECT last_name FROM c ORDER BY n DESC, last_name COLLATE "C" LIMIT 1)
SELECT * FROM prior_players WHERE last_name = (SELECT last_name FROM top)
"""

PLAYERS_BY_POSITION_ACTIVE_SQL = "SELECT * FROM prior_players WHERE position = 'QB' AND active = 1"

INJURY_HISTORY_SQL = """
WITH c AS (SELECT player_id, count(*) AS n FROM prior_injuries GROUP BY player_id),
top AS (SELECT player_id FROM c ORDER BY n DESC, player_id COLLATE "C" LIMIT 1)
SELECT * FROM prior_injuries WHERE player_id = (SELECT player_id FROM top)
"""

CLUSTERED_FACT_WRITE_SQL = "SELECT * FROM prior_player_games"


def _most_frequent(df: DataFrame, col: str) -> DataFrame:
    """One row: the most frequent non-NULL value of ``col`` (ties to the
    smallest), computed in Spark so it joins back without a driver trip.

    Two global aggregates with map-side partials (the top count, then the
    smallest value having it); no step gathers the distinct values in one
    task."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    top = counts.agg(F.max("_n").alias("_n"))  # a global aggregate: one row
    return counts.join(F.broadcast(top), "_n").agg(F.min(col).alias(col))


def yardage_leaders(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The top ``k`` stored player-game rows by passing, rushing, then receiving yards."""
    return lookups.yardage_leaders(FeedTables(spark, data_dir).prior("fact_player_game"), k)


def player_game_log(spark: SparkSession, data_dir: str, player_id: str = "P00-900001") -> DataFrame:
    """One player's stored game log."""
    return lookups.player_game_log(FeedTables(spark, data_dir).prior("fact_player_game"), player_id)


def game_box_score(spark: SparkSession, data_dir: str, game_id: str | None = None) -> DataFrame:
    """One game's stored rows; without ``game_id``, the earliest stored game."""
    fact = FeedTables(spark, data_dir).prior("fact_player_game")
    if game_id is not None:
        return lookups.game_box_score(fact, game_id)
    first = fact.agg(F.min("game_id").alias("game_id"))  # a global aggregate: one row
    return fact.join(F.broadcast(first), "game_id", "left_semi").select(*lookups.GAME_LOG_COLUMNS)


def player_games_by_date_range(spark: SparkSession, data_dir: str, lo: int = 20230101,
                               hi: int = 20231231) -> DataFrame:
    """Stored player-game rows whose date key lies in ``[lo, hi]``."""
    return lookups.player_games_by_date_range(FeedTables(spark, data_dir).prior("fact_player_game"), lo, hi)


def players_by_surname(spark: SparkSession, data_dir: str, last_name: str | None = None) -> DataFrame:
    """Players with an exact surname; without one, the most common surname."""
    dim = FeedTables(spark, data_dir).prior("dim_player")
    if last_name is not None:
        return lookups.players_by_surname(dim, last_name)
    return dim.join(F.broadcast(_most_frequent(dim, "last_name")), "last_name", "left_semi").select(*dim.columns)


def players_by_position_active(spark: SparkSession, data_dir: str, position: str = "QB",
                               active: int = 1) -> DataFrame:
    """Stored players with a given position and active flag."""
    return lookups.players_by_position_active(FeedTables(spark, data_dir).prior("dim_player"), position, active)


def injury_history(spark: SparkSession, data_dir: str, player_id: str | None = None,
                   season: int | None = None, week: int | None = None) -> DataFrame:
    """A player's stored injury lines; without a player, the player with the
    most stored lines."""
    fact = FeedTables(spark, data_dir).prior("fact_player_injury")
    if player_id is not None:
        return lookups.injury_history(fact, player_id, season, week)
    return fact.join(F.broadcast(_most_frequent(fact, "player_id")), "player_id", "left_semi").select(*fact.columns)


def clustered_fact_write(spark: SparkSession, data_dir: str,
                         columns: tuple[str, ...] = ("player_id", "date_key"),
                         work_dir: str | None = None) -> DataFrame:
    """Rewrite the stored player-game fact clustered by ``columns`` and read
    it back (rows unchanged)."""
    fact = FeedTables(spark, data_dir).prior("fact_player_game")
    wh = Warehouse(spark, join_path(work_dir or shared_work_dir(spark, "clustered"), "warehouse"))
    wh.write("fact_player_game", fact, sort_by=columns)
    return wh.read("fact_player_game")
