"""Jobs that check the feeds before a load and the warehouse after it."""

from __future__ import annotations

import logging
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxscore.operators import audits, games, stats
from boxscore.operators.merge import run_time
from boxscore.plans.dimensions import DATE_DIMENSION_SQL
from boxscore.plans.rollups import PLAYER_GAME_STATS_SQL
from boxscore.sources.feeds import MissingInputError, absent_columns, read_table
from boxscore.sources.tables import FeedTables

log = logging.getLogger(__name__)

# The columns that a load reads from each feed, and whether it needs them.
LOADED_COLUMNS = {
    "rosters": dict.fromkeys(("player_id", "first_name", "last_name", "position", "birth_date"), True),
    "plays": dict.fromkeys(
        ("game_id", "passer_player_id", "rusher_player_id", "receiver_player_id", "pass_attempt", "complete_pass", "passing_yards",
         "pass_touchdown", "interception", "rush_attempt", "rushing_yards", "rush_touchdown", "receiving_yards"), True),
    "injury_reports": {"player_id": True} | dict.fromkeys(("season", "week", "injury_type", "status"), False),
}

RECONCILE_GAMES_SQL = f"""
WITH c AS ({PLAYER_GAME_STATS_SQL}), f AS (SELECT DISTINCT game_id, player_id FROM prior_player_games),
k AS (SELECT coalesce(c.game_id, f.game_id) AS game_id, count(c.game_id) AS credited, count(f.game_id) AS stored,
    count(*) FILTER (WHERE f.game_id IS NULL) AS missing, count(*) FILTER (WHERE c.game_id IS NULL) AS extra
  FROM c FULL JOIN f ON c.game_id = f.game_id AND c.player_id = f.player_id GROUP BY 1),
p AS (SELECT game_id, count(DISTINCT play_id) AS plays FROM plays GROUP BY game_id),
s AS (SELECT game_id, arg_max(game_status, updated_at) AS status FROM schedules GROUP BY game_id),
g AS (SELECT game_id FROM p UNION SELECT game_id FROM s UNION SELECT game_id FROM f)
SELECT g.game_id, s.status, coalesce(p.plays, 0) AS plays, coalesce(k.credited, 0) AS credited, coalesce(k.stored, 0) AS stored,
  coalesce(k.missing, 0) AS missing, coalesce(k.extra, 0) AS extra
FROM g LEFT JOIN s USING (game_id) LEFT JOIN p USING (game_id) LEFT JOIN k USING (game_id) WHERE g.game_id IS NOT NULL
"""


def _column_sql(feed: str, column: str, required: bool) -> str:
    nan = f" OR isnan({column})" if column.endswith(("_attempt", "_pass", "_yards", "_touchdown", "interception")) else ""
    return (f"SELECT '{feed}' AS feed, '{column}' AS column_name, {required} AS required, true AS present, "
            f"count(*) AS rows, count(*) FILTER (WHERE {column} IS NULL{nan}) AS missing FROM {feed}")


CHECK_FEED_COLUMNS_SQL = " UNION ALL ".join(_column_sql(f, c, r) for f, columns in LOADED_COLUMNS.items() for c, r in columns.items())

_TARGET_SQL = {"dim_game": "SELECT game_id FROM schedules", "dim_player": "SELECT player_id FROM prior_players", "dim_team": "SELECT team_id FROM teams",
               "dim_date": f"SELECT date_key FROM ({DATE_DIMENSION_SQL})"}
_STORED_SQL = {"fact_player_game": "prior_player_games", "fact_player_injury": "prior_injuries", "dim_player": "prior_players"}
AUDIT_REFERENCES_SQL = " UNION ALL ".join(
    f"""SELECT '{r.table}' AS table_name, '{r.column}' AS column_name, '{r.target}' AS target, count({r.column}) AS filled,
  count(*) - count({r.column}) AS empty, count(*) FILTER (WHERE {r.column} NOT IN ({_TARGET_SQL[r.target]})) AS orphan_rows,
  count(DISTINCT {r.column}) FILTER (WHERE {r.column} NOT IN ({_TARGET_SQL[r.target]})) AS orphan_values FROM {_STORED_SQL[r.table]}"""
    for r in audits.REFERENCES)

RESOLVE_INJURY_PLAYERS_SQL = """
WITH k AS (SELECT DISTINCT player_id AS id, translate(trim(player_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS clean,
             FROM rosters WHERE player_id IS NOT NULL),
c AS (SELECT clean, min(id) AS id FROM k GROUP BY clean HAVING count(*) = 1),
n AS (SELECT trim(first_name, ' ') || ' ' || trim(last_name, ' ') AS name, min(player_id) AS id FROM rosters
      WHERE player_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT player_id) = 1)
SELECT r.player_id, r.full_name, r.season, r.week, coalesce(k.id, c.id, n.id) AS resolved_id,
  CASE WHEN k.id IS NOT NULL THEN 'exact' WHEN c.id IS NOT NULL THEN 'cleaned' WHEN n.id IS NOT NULL THEN 'name' ELSE 'none' END AS method
FROM injury_reports r LEFT JOIN k ON r.player_id = k.id
  LEFT JOIN c ON translate(trim(r.player_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') = c.clean
  LEFT JOIN n ON r.player_id IS NULL AND trim(r.full_name, ' ') = n.name
"""


def check_feed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the columns that a load reads are filled, one row per feed and
    column.  Absent required columns fail the job, which names all of them;
    absent optional ones are logged."""
    feeds = {name: read_table(spark, data_dir, name) for name in LOADED_COLUMNS}
    for required in (True, False):
        absent = absent_columns(spark, data_dir, {name: [c for c, x in columns.items() if x == required] for name, columns in LOADED_COLUMNS.items()})
        if absent and required:
            raise MissingInputError(f"required columns absent: {', '.join(absent)}")
        for column in absent:
            log.warning("optional column %s is absent", column)
    parts = []
    for name, columns in LOADED_COLUMNS.items():
        required = F.col("column_name").isin([c for c, x in columns.items() if x])
        present = F.col("column_name").isin([c for c in columns if c in feeds[name].columns])
        parts.append(audits.missing_values(feeds[name], list(columns)).select(
            F.lit(name).alias("feed"), "column_name", required.alias("required"), present.alias("present"), "rows", "missing"))
    return reduce(DataFrame.unionAll, parts)


def audit_references(spark: SparkSession, data_dir: str, ts: datetime | None = None) -> DataFrame:
    """Check every reference between the stored tables of a warehouse."""
    t = FeedTables(spark, data_dir)
    tables = {name: t.prior(name) for name in ("fact_player_game", "fact_player_injury", "dim_player")}
    tables["dim_game"] = games.game_dimension(t.schedules(), t.teams(), run_time(ts))
    tables["dim_team"] = games.team_dimension(t.teams())
    tables["dim_date"] = games.date_dimension(t.schedules())
    return audits.audit_references(tables)


def resolve_injury_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every injury line with the player it is about, as far as that is certain."""
    t = FeedTables(spark, data_dir)
    return audits.resolve_injury_players(t.injury_reports(), t.rosters())


def reconcile_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every game with what arrived of it and what the warehouse holds."""
    t = FeedTables(spark, data_dir)
    return audits.reconcile_games(t.schedules(), t.plays(), stats.player_game_stats(t.plays()), t.prior("fact_player_game"))
