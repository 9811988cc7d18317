"""Feed-quality and cross-feed reports: re-sent plays, unscheduled games,
roster conflicts, injury summaries and players the warehouse would miss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boxscore.operators import analytics, conform, plays as play_ops, quality, stats
from boxscore.plans.rollups import PLAYER_GAME_ROWS_SQL
from boxscore.plans.staging import CONFORM_INJURIES_SQL, CONFORM_PLAYER_GAME_SQL
from boxscore.sources.tables import FeedTables

LATEST_PLAY_VERSIONS_SQL = """
WITH m AS (SELECT *, max(ingested_at) OVER (PARTITION BY game_id, play_id) AS _mx FROM plays)
SELECT DISTINCT * EXCLUDE (_mx) FROM m WHERE game_id IS NULL OR ingested_at = _mx
"""

DUPLICATE_PLAYS_REPORT_SQL = """
WITH v AS (SELECT *, count(*) AS _n FROM plays WHERE game_id IS NOT NULL GROUP BY ALL)
SELECT game_id, play_id, CAST(sum(_n) AS BIGINT) AS copies, CAST(count(*) AS BIGINT) AS versions,
  min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM v GROUP BY game_id, play_id HAVING sum(_n) > 1
"""

PLAYS_WITHOUT_SCHEDULE_SQL = """
SELECT game_id, CAST(count(*) AS BIGINT) AS rows FROM plays
WHERE game_id IS NOT NULL AND game_id NOT IN (SELECT game_id FROM schedules WHERE game_id IS NOT NULL)
GROUP BY game_id
"""

ROSTER_POSITION_CONFLICTS_SQL = """
SELECT player_id, list_sort(list(DISTINCT position)) AS positions, CAST(count(DISTINCT position) AS INTEGER) AS n
FROM rosters WHERE player_id IS NOT NULL AND position IS NOT NULL
GROUP BY player_id HAVING count(DISTINCT position) > 1
"""

PLAYER_TEAM_SEASONS_SQL = """
SELECT player_id, season, list_sort(list(DISTINCT team)) AS teams, CAST(count(*) AS BIGINT) AS lines
FROM rosters WHERE player_id IS NOT NULL GROUP BY player_id, season
"""

WEEKLY_INJURY_SUMMARY_SQL = """
WITH c AS (
  SELECT player_id, team, status,
    CASE WHEN regexp_matches(trim(season), '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
      THEN TRY_CAST(trim(season) AS DOUBLE) END AS s,
    CASE WHEN regexp_matches(trim(week), '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
      THEN TRY_CAST(trim(week) AS DOUBLE) END AS w
  FROM injury_reports WHERE player_id IS NOT NULL)
SELECT CAST(s AS INTEGER) AS season, CAST(w AS INTEGER) AS week, team, status,
  CAST(count(DISTINCT player_id) AS BIGINT) AS players, CAST(count(*) AS BIGINT) AS lines
FROM c WHERE s = floor(s) AND w = floor(w) AND NOT isnan(s) AND NOT isnan(w)
GROUP BY ALL
"""

OUT_PLAYERS_WHO_PLAYED_SQL = PLAYER_GAME_ROWS_SQL + f""",
inj AS ({CONFORM_INJURIES_SQL}),
o AS (SELECT DISTINCT CAST(season AS INTEGER) AS season, CAST(week AS INTEGER) AS week, player_id
      FROM inj WHERE status = 'Out' AND season = floor(season) AND week = floor(week))
SELECT pg.season, pg.week, pg.player_id, CAST(count(*) AS BIGINT) AS games
FROM pg JOIN o ON pg.season = o.season AND pg.week = o.week AND pg.player_id = o.player_id
GROUP BY pg.season, pg.week, pg.player_id
"""

ORPHAN_FACT_PLAYERS_SQL = PLAYER_GAME_ROWS_SQL + """
SELECT player_id, CAST(count(*) AS BIGINT) AS games FROM pg
WHERE player_id NOT IN (SELECT player_id FROM prior_players WHERE player_id IS NOT NULL)
  AND player_id NOT IN (SELECT player_id FROM rosters WHERE player_id IS NOT NULL)
GROUP BY player_id
"""

CHANGED_PLAYER_GAMES_SQL = f"""
WITH s AS ({CONFORM_PLAYER_GAME_SQL}),
d AS (
  SELECT s.game_id, s.player_id, [
    CASE WHEN s.pass_attempts IS DISTINCT FROM f.pass_attempts THEN 'pass_attempts' END,
    CASE WHEN s.completions IS DISTINCT FROM f.pass_completions THEN 'pass_completions' END,
    CASE WHEN s.pass_yards IS DISTINCT FROM f.pass_yards THEN 'pass_yards' END,
    CASE WHEN s.pass_tds IS DISTINCT FROM f.pass_tds THEN 'pass_tds' END,
    CASE WHEN s.interception IS DISTINCT FROM f.interception THEN 'interception' END,
    CASE WHEN s.rush_attempts IS DISTINCT FROM f.rush_attempts THEN 'rush_attempts' END,
    CASE WHEN s.rush_yards IS DISTINCT FROM f.rush_yards THEN 'rush_yards' END,
    CASE WHEN s.rush_tds IS DISTINCT FROM f.rush_tds THEN 'rush_tds' END,
    CASE WHEN s.receptions IS DISTINCT FROM f.receptions THEN 'receptions' END,
    CASE WHEN s.rec_yards IS DISTINCT FROM f.rec_yards THEN 'rec_yards' END,
    CASE WHEN s.rec_tds IS DISTINCT FROM f.rec_tds THEN 'rec_tds' END,
    CASE WHEN s.total_tds IS DISTINCT FROM f.total_tds THEN 'total_tds' END,
    CASE WHEN s.fumbles IS DISTINCT FROM f.fumbles THEN 'fumbles' END] AS l
  FROM s JOIN prior_player_games f ON s.game_id = f.game_id AND s.player_id = f.player_id)
SELECT game_id, player_id, list_sort(list_filter(l, lambda x: x IS NOT NULL)) AS changed
FROM d WHERE len(list_filter(l, lambda x: x IS NOT NULL)) > 0
"""


def latest_play_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each play's latest delivered version; identical re-sends collapse."""
    return play_ops.latest_play_versions(FeedTables(spark, data_dir).plays())


def duplicate_plays_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays delivered more than once: copies, distinct versions, first and last delivery."""
    return play_ops.duplicate_plays_report(FeedTables(spark, data_dir).plays())


def plays_without_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Game ids in the play feed that the schedule does not list, with their play counts."""
    t = FeedTables(spark, data_dir)
    return play_ops.plays_without_schedule(t.plays(), t.schedules())


def roster_position_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players whose roster lines disagree on position."""
    return quality.roster_position_conflicts(FeedTables(spark, data_dir).rosters())


def player_team_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player and season: the teams the roster feed lists and the number of lines."""
    return quality.player_team_seasons(FeedTables(spark, data_dir).rosters())


def weekly_injury_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Injured players and report lines per season, week, team and status."""
    return quality.weekly_injury_summary(FeedTables(spark, data_dir).injury_reports())


def out_players_who_played(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players reported Out for a week who have a game row that week."""
    t = FeedTables(spark, data_dir)
    played = stats.player_game_stats(t.plays(), carry=("season", "week"))
    return quality.out_players_who_played(conform.conform_injuries(t.injury_reports()), played)


def orphan_fact_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players with game rows that the player dimension would still lack
    after loading the roster feed."""
    t = FeedTables(spark, data_dir)
    return quality.orphan_fact_players(
        stats.player_game_stats(t.plays()), t.prior("dim_player"), t.rosters()
    )


def changed_player_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored player-game rows a fresh load of the play feed would change."""
    t = FeedTables(spark, data_dir)
    staged = conform.conform_player_game(stats.player_game_stats(t.plays()))
    return quality.changed_player_games(staged, t.prior("fact_player_game"))


DRIVE_SUMMARY_SQL = f"""
WITH p AS ({LATEST_PLAY_VERSIONS_SQL}),
t AS (
  SELECT game_id, drive, posteam, count(*) AS plays,
    coalesce(sum(CASE WHEN isnan(yards_gained) THEN NULL ELSE yards_gained END), 0) AS yards,
    coalesce(sum(CASE WHEN isnan(pass_touchdown) THEN NULL ELSE pass_touchdown END), 0)
      + coalesce(sum(CASE WHEN isnan(rush_touchdown) THEN NULL ELSE rush_touchdown END), 0) AS touchdowns,
    coalesce(sum(CASE WHEN isnan(interception) THEN NULL ELSE interception END), 0)
      + coalesce(sum(CASE WHEN isnan(fumble_lost) THEN NULL ELSE fumble_lost END), 0) AS giveaways,
    max(CASE WHEN isnan(game_seconds_remaining) THEN NULL ELSE game_seconds_remaining END) AS s0,
    min(CASE WHEN isnan(game_seconds_remaining) THEN NULL ELSE game_seconds_remaining END) AS s1
  FROM p WHERE game_id IS NOT NULL AND drive IS NOT NULL GROUP BY game_id, drive, posteam),
r AS (SELECT *, row_number() OVER (PARTITION BY game_id, drive
        ORDER BY posteam IS NULL, plays DESC, posteam COLLATE "C") AS rn FROM t)
SELECT game_id, drive, max(CASE WHEN rn = 1 THEN posteam END) AS posteam,
  CAST(sum(plays) AS BIGINT) AS plays, CAST(sum(yards) AS BIGINT) AS yards,
  CAST(sum(touchdowns) AS BIGINT) AS touchdowns, CAST(sum(giveaways) AS BIGINT) AS giveaways,
  CAST(max(s0) AS DOUBLE) AS start_seconds, CAST(min(s1) AS DOUBLE) AS end_seconds
FROM r GROUP BY game_id, drive
"""


def drive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per game and drive over the latest version of each play:
    offense, plays, yards, touchdowns, giveaways and the clock span."""
    return analytics.drive_summary(play_ops.latest_play_versions(FeedTables(spark, data_dir).plays()))
