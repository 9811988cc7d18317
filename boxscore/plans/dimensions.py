"""Jobs that build the date, team and game dimensions, game results and the
team-game fact from the schedule, team and play feeds."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from boxscore.operators import games
from boxscore.operators.merge import run_time
from boxscore.sources.tables import FeedTables

_LATEST_GAME_SQL = """
WITH g AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY updated_at DESC) AS _rn
                 FROM schedules) WHERE _rn = 1)
"""

GAME_RESULTS_SQL = _LATEST_GAME_SQL + """
SELECT game_id, season, week,
  CASE WHEN home_score > away_score THEN home_team WHEN away_score > home_score THEN away_team END AS winner,
  CASE WHEN home_score > away_score THEN away_team WHEN away_score > home_score THEN home_team END AS loser,
  CAST(abs(home_score - away_score) AS INTEGER) AS margin, home_score = away_score AS tie
FROM g WHERE game_status = 'final'
"""

TEAM_DIMENSION_SQL = """
SELECT team_id, team_name, city, team_abbr AS abbreviation, conference, division, CAST(active AS TINYINT) AS active
FROM teams
"""

DATE_DIMENSION_SQL = """
WITH b AS (SELECT min(gameday) AS lo, max(gameday) AS hi FROM schedules),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM b),
p AS (SELECT season, min(CASE WHEN week >= 19 THEN gameday END) AS playoff_day, max(gameday) AS last_day
      FROM schedules GROUP BY season),
x AS (SELECT date, CASE WHEN month(date) >= 3 THEN year(date) ELSE year(date) - 1 END AS s FROM d)
SELECT CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_key, date,
  CAST(year(date) AS SMALLINT) AS year, CAST(month(date) AS TINYINT) AS month,
  CAST(day(date) AS TINYINT) AS day, CAST(isodow(date) AS TINYINT) AS weekday,
  CAST(CASE WHEN dayofweek(date) IN (0, 6) THEN 1 ELSE 0 END AS TINYINT) AS is_weekend,
  CAST(s AS VARCHAR) AS season,
  CAST(CASE WHEN date >= p.playoff_day AND date <= p.last_day THEN 1 ELSE 0 END AS TINYINT) AS is_playoffs
FROM x LEFT JOIN p ON x.s = p.season
"""


def game_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winner, loser and margin of each final game, from its latest schedule row."""
    return games.game_results(FeedTables(spark, data_dir).schedules())


def team_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The team reference table typed as the team dimension."""
    return games.team_dimension(FeedTables(spark, data_dir).teams())


def game_dimension(spark: SparkSession, data_dir: str, ts: datetime | None = None) -> DataFrame:
    """One row per game from its latest schedule row, with team ids and the load time."""
    t = FeedTables(spark, data_dir)
    return games.game_dimension(t.schedules(), t.teams(), run_time(ts))


def team_game_facts(spark: SparkSession, data_dir: str, ts: datetime | None = None) -> DataFrame:
    """Two rows per final game, one per team: yards from plays, points from the schedule."""
    t = FeedTables(spark, data_dir)
    return games.team_game_facts(t.plays(), t.schedules(), t.teams(), run_time(ts))


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every calendar day of the schedule's span with its date parts and labels."""
    return games.date_dimension(FeedTables(spark, data_dir).schedules())


TEAM_SEASON_STANDINGS_SQL = _LATEST_GAME_SQL + """,
s AS (
  SELECT season, home_team AS team, home_score AS pf, away_score AS pa FROM g WHERE game_status = 'final'
  UNION ALL
  SELECT season, away_team, away_score, home_score FROM g WHERE game_status = 'final')
SELECT CAST(season AS INTEGER) AS season, team, CAST(count(*) AS BIGINT) AS games,
  CAST(count(*) FILTER (WHERE pf > pa) AS BIGINT) AS wins,
  CAST(count(*) FILTER (WHERE pf < pa) AS BIGINT) AS losses,
  CAST(count(*) FILTER (WHERE pf = pa) AS BIGINT) AS ties,
  CAST(coalesce(sum(pf), 0) AS BIGINT) AS points_for, CAST(coalesce(sum(pa), 0) AS BIGINT) AS points_against
FROM s GROUP BY season, team
"""


def team_season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wins, losses, ties and points per team and season from final games."""
    return games.team_season_standings(FeedTables(spark, data_dir).schedules())


# Reference SQL for the dimension rows apart from the load timestamp.
GAME_DIMENSION_ROWS_SQL = _LATEST_GAME_SQL + """
SELECT g.game_id, CAST(g.season AS SMALLINT) AS season, CAST(g.week AS TINYINT) AS week,
  g.gameday AS game_date, h.team_id AS home_team_id, a.team_id AS away_team_id,
  g.home_score, g.away_score, g.game_status AS status, g.stadium AS venue
FROM g LEFT JOIN teams h ON g.home_team = h.team_abbr LEFT JOIN teams a ON g.away_team = a.team_abbr
"""

# Team-game rows apart from the load timestamps and the columns without a
# source rule (turnovers, possession time).
TEAM_GAME_FACTS_ROWS_SQL = _LATEST_GAME_SQL + """,
y AS (
  SELECT game_id, posteam,
    coalesce(sum(CASE WHEN pass_attempt = 1 AND NOT isnan(passing_yards) THEN passing_yards END), 0) AS py,
    coalesce(sum(CASE WHEN rush_attempt = 1 AND NOT isnan(rushing_yards) THEN rushing_yards END), 0) AS ry
  FROM plays WHERE game_id IS NOT NULL AND posteam IS NOT NULL GROUP BY game_id, posteam),
s AS (
  SELECT game_id, gameday, home_team AS team, away_team AS opp, home_score AS pf, away_score AS pa
  FROM g WHERE game_status = 'final'
  UNION ALL
  SELECT game_id, gameday, away_team, home_team, away_score, home_score FROM g WHERE game_status = 'final')
SELECT s.game_id, t.team_id, o.team_id AS opponent_team_id,
  CAST(strftime(s.gameday, '%Y%m%d') AS INTEGER) AS date_key,
  CAST(coalesce(y.py, 0) + coalesce(y.ry, 0) AS INTEGER) AS total_yards,
  CAST(coalesce(y.py, 0) AS INTEGER) AS passing_yards, CAST(coalesce(y.ry, 0) AS INTEGER) AS rushing_yards,
  s.pf AS points_scored, s.pa AS points_allowed,
  CAST(CASE WHEN s.pf > s.pa THEN 1 ELSE 0 END AS TINYINT) AS win_flag
FROM s LEFT JOIN y ON s.game_id = y.game_id AND s.team = y.posteam
  LEFT JOIN teams t ON s.team = t.team_abbr LEFT JOIN teams o ON s.opp = o.team_abbr
"""
