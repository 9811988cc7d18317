"""Jobs that describe players and teams as they stood before each game."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boxscore.operators import previews, ratings
from boxscore.operators.stats import attach_game_dates, player_game_stats
from boxscore.plans.rollups import PLAYER_GAME_DATES_SQL
from boxscore.plans.staging import CONFORM_INJURIES_SQL
from boxscore.sources.tables import FeedTables

PLAYER_FORM_SQL = f"""
WITH p AS ({PLAYER_GAME_DATES_SQL})
SELECT game_id, player_id, date_key, CAST(count(*) OVER w AS INTEGER) AS games,
  avg(pass_yards) OVER w AS pass_yards_avg, avg(rushing_yards) OVER w AS rush_yards_avg,
  avg(rec_yards) OVER w AS rec_yards_avg, avg(total_tds) OVER w AS total_tds_avg
FROM p WHERE date_key IS NOT NULL
WINDOW w AS (PARTITION BY player_id ORDER BY date_key, game_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
"""

GAME_PREVIEW_SQL = f"""
WITH g AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY updated_at DESC) AS _rn FROM schedules) WHERE _rn = 1),
s AS (SELECT game_id, season, week, gameday, game_status, home_team AS team, away_team AS opponent, home_score AS own, away_score AS other FROM g
      UNION ALL SELECT game_id, season, week, gameday, game_status, away_team, home_team, away_score, home_score FROM g),
f AS (SELECT * FROM s WHERE game_status = 'final' AND own IS NOT NULL AND other IS NOT NULL),
i AS ({CONFORM_INJURIES_SQL.replace("injury_type, status", "team, status")}),
o AS (SELECT season, week, team, count(DISTINCT player_id) AS n FROM i WHERE status = 'Out' GROUP BY ALL)
SELECT s.game_id, s.team, s.opponent, CAST(s.season AS INTEGER) AS season, CAST(s.week AS INTEGER) AS week,
  count(f.game_id) AS games, count(*) FILTER (WHERE f.own > f.other) AS wins, count(*) FILTER (WHERE f.own < f.other) AS losses,
  count(*) FILTER (WHERE f.own = f.other) AS ties, avg(f.own) AS points_for_avg, avg(f.other) AS points_against_avg,
  coalesce(any_value(o.n), 0) AS players_out
FROM s LEFT JOIN f ON s.season = f.season AND s.team = f.team AND f.gameday < s.gameday
  LEFT JOIN o ON o.season = s.season AND o.week = s.week AND o.team = s.team
GROUP BY s.game_id, s.team, s.opponent, s.season, s.week
"""


def player_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's average production over the five games before each game."""
    t = FeedTables(spark, data_dir)
    return previews.player_form(attach_game_dates(player_game_stats(t.plays()), t.schedules()))


def game_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both teams' season record before each game, and their players ruled out."""
    t = FeedTables(spark, data_dir)
    return previews.game_preview(t.schedules(), t.injury_reports())


def team_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every season's teams, rated by margin and opponents."""
    return ratings.team_ratings(FeedTables(spark, data_dir).schedules())
