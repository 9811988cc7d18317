"""Jobs that roll the play feed up into player, team and season statistics.

Each job takes the folder holding the feeds and returns a lazy DataFrame.
Where a job's result can be stated in SQL, the SQL beside it is the
reference the tests compare the job with (DuckDB over the same tables).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxscore.operators import analytics, stats
from boxscore.operators.conform import conform_player_game
from boxscore.operators.merge import run_time
from boxscore.operators.upserts import upsert_player_games
from boxscore.operators.stats import attach_game_dates, last_game_date
from boxscore.sources.paths import join_path, shared_work_dir
from boxscore.sources.tables import FeedTables
from boxscore.sources.warehouse import Warehouse

# Per-role rows of the play feed, with NaN read as NULL (DuckDB).
PLAYER_GAME_ROWS_SQL = """
WITH c AS (
  SELECT game_id, season, week, passer_player_id, rusher_player_id, receiver_player_id,
    pass_attempt, rush_attempt, complete_pass,
    CASE WHEN isnan(complete_pass) THEN NULL ELSE CAST(complete_pass AS DOUBLE) END AS comp,
    CASE WHEN isnan(passing_yards) THEN NULL ELSE CAST(passing_yards AS DOUBLE) END AS pyds,
    CASE WHEN isnan(pass_touchdown) THEN NULL ELSE CAST(pass_touchdown AS DOUBLE) END AS ptd,
    CASE WHEN isnan(interception) THEN NULL ELSE CAST(interception AS DOUBLE) END AS intc,
    CASE WHEN isnan(rushing_yards) THEN NULL ELSE CAST(rushing_yards AS DOUBLE) END AS ryds,
    CASE WHEN isnan(rush_touchdown) THEN NULL ELSE CAST(rush_touchdown AS DOUBLE) END AS rtd,
    CASE WHEN isnan(receiving_yards) THEN NULL ELSE CAST(receiving_yards AS DOUBLE) END AS wyds
  FROM plays WHERE game_id IS NOT NULL),
roles AS (
  SELECT game_id, season, week, passer_player_id AS player_id,
    1 AS pa, comp, pyds, ptd, intc, 0 AS ra, NULL AS ryds, NULL AS rtd, 0 AS rc, NULL AS wyds, NULL AS wtd
  FROM c WHERE pass_attempt = 1 AND passer_player_id IS NOT NULL
  UNION ALL
  SELECT game_id, season, week, rusher_player_id,
    0, NULL, NULL, NULL, NULL, 1, ryds, rtd, 0, NULL, NULL
  FROM c WHERE rush_attempt = 1 AND rusher_player_id IS NOT NULL
  UNION ALL
  SELECT game_id, season, week, receiver_player_id,
    0, NULL, NULL, NULL, NULL, 0, NULL, NULL, 1, wyds, ptd
  FROM c WHERE complete_pass = 1 AND receiver_player_id IS NOT NULL),
pg AS (
  SELECT game_id, player_id, min(season) AS season, min(week) AS week,
    CAST(sum(pa) AS BIGINT) AS pass_attempts,
    CAST(coalesce(sum(comp), 0) AS BIGINT) AS completions,
    CAST(coalesce(sum(pyds), 0) AS BIGINT) AS pass_yards,
    CAST(coalesce(sum(ptd), 0) AS BIGINT) AS pass_tds,
    CAST(coalesce(sum(intc), 0) AS BIGINT) AS interception,
    CAST(sum(ra) AS BIGINT) AS rush_attempts,
    CAST(coalesce(sum(ryds), 0) AS BIGINT) AS rushing_yards,
    CAST(coalesce(sum(rtd), 0) AS BIGINT) AS rush_tds,
    CAST(sum(rc) AS BIGINT) AS receptions,
    CAST(coalesce(sum(wyds), 0) AS BIGINT) AS rec_yards,
    CAST(coalesce(sum(wtd), 0) AS BIGINT) AS rec_tds
  FROM roles GROUP BY game_id, player_id)
"""

PLAYER_GAME_STATS_SQL = PLAYER_GAME_ROWS_SQL + """
SELECT game_id, player_id, pass_attempts, completions, pass_yards, pass_tds, interception,
  rush_attempts, rushing_yards, rush_tds, receptions, rec_yards, rec_tds,
  pass_tds + rush_tds + rec_tds AS total_tds
FROM pg
"""

_ROLE_SQL = """
SELECT game_id, {id} AS player_id, CAST(count(*) AS BIGINT) AS {count_as}, {sums}
FROM plays WHERE {flag} = 1 AND game_id IS NOT NULL AND {id} IS NOT NULL
GROUP BY game_id, {id}
"""


def _nn(c: str) -> str:
    return f"CAST(coalesce(sum(CASE WHEN isnan({c}) THEN NULL ELSE CAST({c} AS DOUBLE) END), 0) AS BIGINT)"


PASSING_STATS_SQL = _ROLE_SQL.format(
    id="passer_player_id", count_as="pass_attempts", flag="pass_attempt",
    sums=f"{_nn('complete_pass')} AS completions, {_nn('passing_yards')} AS pass_yards, "
         f"{_nn('pass_touchdown')} AS pass_tds, {_nn('interception')} AS interception",
)
RUSHING_STATS_SQL = _ROLE_SQL.format(
    id="rusher_player_id", count_as="rush_attempts", flag="rush_attempt",
    sums=f"{_nn('rushing_yards')} AS rushing_yards, {_nn('rush_touchdown')} AS rush_tds",
)
RECEIVING_STATS_SQL = _ROLE_SQL.format(
    id="receiver_player_id", count_as="receptions", flag="complete_pass",
    sums=f"{_nn('receiving_yards')} AS rec_yards, {_nn('pass_touchdown')} AS rec_tds",
)

_TOTALS = """CAST(sum(pass_attempts) AS BIGINT) AS pass_attempts,
  CAST(sum(completions) AS BIGINT) AS completions, CAST(sum(pass_yards) AS BIGINT) AS pass_yards,
  CAST(sum(pass_tds) AS BIGINT) AS pass_tds, CAST(sum(interception) AS BIGINT) AS interception,
  CAST(sum(rush_attempts) AS BIGINT) AS rush_attempts,
  CAST(sum(rushing_yards) AS BIGINT) AS rushing_yards, CAST(sum(rush_tds) AS BIGINT) AS rush_tds,
  CAST(sum(receptions) AS BIGINT) AS receptions, CAST(sum(rec_yards) AS BIGINT) AS rec_yards,
  CAST(sum(rec_tds) AS BIGINT) AS rec_tds,
  CAST(sum(pass_tds + rush_tds + rec_tds) AS BIGINT) AS total_tds"""

SEASON_PLAYER_TOTALS_SQL = PLAYER_GAME_ROWS_SQL + f"""
SELECT season, player_id, CAST(count(*) AS BIGINT) AS games, {_TOTALS}
FROM pg GROUP BY season, player_id
"""

CAREER_PLAYER_TOTALS_SQL = PLAYER_GAME_ROWS_SQL + f"""
SELECT player_id, CAST(count(DISTINCT season) AS BIGINT) AS seasons,
  min(season) AS first_season, max(season) AS last_season,
  CAST(count(*) AS BIGINT) AS games, {_TOTALS}
FROM pg GROUP BY player_id
"""

SEASON_LEADERS_TOP_K_SQL = PLAYER_GAME_ROWS_SQL + """,
st AS (
  SELECT season, player_id, sum(pass_yards) AS pass_yards, sum(rushing_yards) AS rushing_yards,
    sum(rec_yards) AS rec_yards, sum(pass_tds + rush_tds + rec_tds) AS total_tds
  FROM pg GROUP BY season, player_id),
lng AS (
  SELECT season, 'pass_yards' AS stat, player_id, pass_yards AS value FROM st
  UNION ALL SELECT season, 'rushing_yards', player_id, rushing_yards FROM st
  UNION ALL SELECT season, 'rec_yards', player_id, rec_yards FROM st
  UNION ALL SELECT season, 'total_tds', player_id, total_tds FROM st),
r AS (
  SELECT season, stat, CAST(row_number() OVER (PARTITION BY season, stat
      ORDER BY value DESC, player_id COLLATE "C" ASC) AS INTEGER) AS rank, player_id,
    CAST(value AS BIGINT) AS value
  FROM lng)
SELECT * FROM r WHERE rank <= 10
"""

TEAM_SEASON_OFFENSE_SQL = """
WITH c AS (
  SELECT season, posteam, pass_attempt = 1 AS is_pass, rush_attempt = 1 AS is_rush,
    CASE WHEN isnan(complete_pass) THEN NULL ELSE CAST(complete_pass AS DOUBLE) END AS comp,
    CASE WHEN isnan(passing_yards) THEN NULL ELSE CAST(passing_yards AS DOUBLE) END AS pyds,
    CASE WHEN isnan(rushing_yards) THEN NULL ELSE CAST(rushing_yards AS DOUBLE) END AS ryds,
    CASE WHEN isnan(pass_touchdown) THEN NULL ELSE CAST(pass_touchdown AS DOUBLE) END AS ptd,
    CASE WHEN isnan(rush_touchdown) THEN NULL ELSE CAST(rush_touchdown AS DOUBLE) END AS rtd,
    CASE WHEN isnan(interception) THEN NULL ELSE CAST(interception AS DOUBLE) END AS intc,
    CASE WHEN isnan(fumble_lost) THEN NULL ELSE CAST(fumble_lost AS DOUBLE) END AS fl
  FROM plays WHERE posteam IS NOT NULL)
SELECT season, posteam AS team, CAST(count(*) AS BIGINT) AS plays,
  CAST(count(*) FILTER (WHERE is_pass) AS BIGINT) AS pass_attempts,
  CAST(coalesce(sum(comp) FILTER (WHERE is_pass), 0) AS BIGINT) AS completions,
  CAST(coalesce(sum(pyds) FILTER (WHERE is_pass), 0) AS BIGINT) AS passing_yards,
  CAST(count(*) FILTER (WHERE is_rush) AS BIGINT) AS rush_attempts,
  CAST(coalesce(sum(ryds) FILTER (WHERE is_rush), 0) AS BIGINT) AS rushing_yards,
  CAST(coalesce(sum(ptd), 0) + coalesce(sum(rtd), 0) AS BIGINT) AS touchdowns,
  CAST(coalesce(sum(intc), 0) AS BIGINT) AS interceptions,
  CAST(coalesce(sum(fl), 0) AS BIGINT) AS fumbles_lost
FROM c GROUP BY season, posteam
"""

PASSER_RECEIVER_PAIRS_SQL = """
WITH c AS (
  SELECT season, passer_player_id, receiver_player_id, complete_pass = 1 AS caught,
    CASE WHEN isnan(complete_pass) THEN NULL ELSE CAST(complete_pass AS DOUBLE) END AS comp,
    CASE WHEN isnan(receiving_yards) THEN NULL ELSE CAST(receiving_yards AS DOUBLE) END AS wyds,
    CASE WHEN isnan(pass_touchdown) THEN NULL ELSE CAST(pass_touchdown AS DOUBLE) END AS ptd
  FROM plays
  WHERE pass_attempt = 1 AND game_id IS NOT NULL AND passer_player_id IS NOT NULL
    AND receiver_player_id IS NOT NULL)
SELECT season, passer_player_id, receiver_player_id, CAST(count(*) AS BIGINT) AS targets,
  CAST(coalesce(sum(comp), 0) AS BIGINT) AS completions,
  CAST(coalesce(sum(wyds) FILTER (WHERE caught), 0) AS BIGINT) AS yards,
  CAST(coalesce(sum(ptd) FILTER (WHERE caught), 0) AS BIGINT) AS touchdowns
FROM c GROUP BY season, passer_player_id, receiver_player_id
"""

PLAYER_GAME_DATES_SQL = PLAYER_GAME_ROWS_SQL + """,
d AS (SELECT game_id, CAST(strftime(arg_max(gameday, updated_at), '%Y%m%d') AS INTEGER) AS date_key
      FROM schedules GROUP BY game_id)
SELECT pg.game_id, player_id, pass_attempts, completions, pass_yards, pass_tds, interception,
  rush_attempts, rushing_yards, rush_tds, receptions, rec_yards, rec_tds,
  pass_tds + rush_tds + rec_tds AS total_tds, d.date_key
FROM pg LEFT JOIN d ON pg.game_id = d.game_id
"""

LAST_GAME_DATE_SQL = PLAYER_GAME_ROWS_SQL + """,
d AS (SELECT game_id, CAST(strftime(arg_max(gameday, updated_at), '%Y%m%d') AS INTEGER) AS date_key
      FROM schedules GROUP BY game_id)
SELECT try_strptime(CAST(max(d.date_key) AS VARCHAR), '%Y%m%d')::DATE AS last_game_date
FROM pg LEFT JOIN d ON pg.game_id = d.game_id
"""


def _plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return FeedTables(spark, data_dir).plays()


def player_game_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per game and player: passing, rushing and receiving sums."""
    return stats.player_game_stats(_plays(spark, data_dir))


def passing_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passing sums per game and passer."""
    return stats.passing_stats(_plays(spark, data_dir))


def rushing_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rushing sums per game and rusher."""
    return stats.rushing_stats(_plays(spark, data_dir))


def receiving_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receiving sums per game and receiver (completed passes only)."""
    return stats.receiving_stats(_plays(spark, data_dir))


def combine_role_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three role tables computed separately, then full-outer-joined."""
    plays = _plays(spark, data_dir)
    return stats.combine_role_stats(
        stats.passing_stats(plays), stats.rushing_stats(plays), stats.receiving_stats(plays)
    )


def player_game_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player-game rows with their game's schedule date key."""
    t = FeedTables(spark, data_dir)
    return attach_game_dates(stats.player_game_stats(t.plays()), t.schedules())


def last_game_date_of_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest game date among the player-game rows of the feed."""
    return last_game_date(player_game_dates(spark, data_dir))


def season_player_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season and player: games and the sum of every player-game measure."""
    pg = stats.player_game_stats(_plays(spark, data_dir), carry=("season",))
    return analytics.season_player_totals(pg)


def career_player_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player: seasons played, first and last season, games and summed measures."""
    pg = stats.player_game_stats(_plays(spark, data_dir), carry=("season",))
    return analytics.career_player_totals(pg)


def season_leaders_top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The top ``k`` players of each season in passing, rushing, receiving yards and touchdowns."""
    totals = season_player_totals(spark, data_dir)
    return analytics.season_leaders(totals, k)


def team_season_offense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season and offense: plays, attempts, yards, touchdowns and giveaways."""
    return analytics.team_season_offense(_plays(spark, data_dir))


def passer_receiver_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season and passer-receiver pair: targets, catches, yards and touchdowns."""
    return analytics.passer_receiver_pairs(_plays(spark, data_dir))


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct players per season (HyperLogLog) with exact play counts."""
    return analytics.approx_distinct_players(_plays(spark, data_dir))


def approx_yardage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of pass and run yards per season."""
    return analytics.approx_yardage_quantiles(_plays(spark, data_dir))


# Fantasy scoring weights (a common points-per-reception scheme): points per
# yard or per event.
FANTASY_WEIGHTS = {
    "pass_yards": 0.04,
    "pass_tds": 4.0,
    "interception": -2.0,
    "rush_yards": 0.1,
    "rush_tds": 6.0,
    "receptions": 1.0,
    "rec_yards": 0.1,
    "rec_tds": 6.0,
    "fumbles": -2.0,
}


def fantasy_points_column(weights: dict[str, float] | None = None) -> F.Column:
    """Weighted sum of the stored measures, as the fact's decimal(6,2)
    (rounded half up; a total beyond the type's range fails the job)."""
    weights = FANTASY_WEIGHTS if weights is None else weights
    total = F.lit(0.0)
    for m, w in weights.items():
        total = total + F.coalesce(F.col(m), F.lit(0)).cast("double") * F.lit(w)
    return F.round(total, 2).cast("decimal(6,2)")


def fantasy_points(spark: SparkSession, data_dir: str, ts: datetime | None = None,
                   weights: dict[str, float] | None = None, work_dir: str | None = None) -> DataFrame:
    """Merge the feed's fresh player-game stats into the stored fact, score
    every row from its stored measures into the declared decimal column,
    write the fact and return it read back."""
    t = FeedTables(spark, data_dir)
    staged = conform_player_game(stats.player_game_stats(t.plays()))
    merged = upsert_player_games(t.prior("fact_player_game"), staged, run_time(ts))
    scored = merged.drop("_action").withColumn("fantasy_points", fantasy_points_column(weights))
    wh = Warehouse(spark, join_path(work_dir or shared_work_dir(spark, "fantasy"), "warehouse"))
    return wh.write("fact_player_game", scored)


PLAYER_SEASON_RATES_SQL = f"""
WITH t AS ({SEASON_PLAYER_TOTALS_SQL})
SELECT season, player_id, games,
  CASE WHEN pass_attempts > 0 THEN completions / pass_attempts END AS completion_rate,
  CASE WHEN pass_attempts > 0 THEN pass_yards / pass_attempts END AS yards_per_pass,
  CASE WHEN rush_attempts > 0 THEN rushing_yards / rush_attempts END AS yards_per_carry,
  CASE WHEN receptions > 0 THEN rec_yards / receptions END AS yards_per_reception,
  CASE WHEN games > 0 THEN total_tds / games END AS tds_per_game
FROM t
"""

RED_ZONE_OPPORTUNITIES_SQL = """
WITH c AS (
  SELECT season, passer_player_id, rusher_player_id, receiver_player_id,
    pass_attempt = 1 AS is_pass, rush_attempt = 1 AS is_rush,
    coalesce(CASE WHEN isnan(pass_touchdown) THEN NULL ELSE pass_touchdown END, 0) AS ptd,
    coalesce(CASE WHEN isnan(rush_touchdown) THEN NULL ELSE rush_touchdown END, 0) AS rtd
  FROM plays
  WHERE game_id IS NOT NULL AND NOT isnan(yardline_100) AND yardline_100 <= 20),
r AS (
  SELECT season, passer_player_id AS player_id, 1 AS pa, 0 AS ru, 0 AS tg, ptd AS td
  FROM c WHERE is_pass AND passer_player_id IS NOT NULL
  UNION ALL SELECT season, rusher_player_id, 0, 1, 0, rtd FROM c WHERE is_rush AND rusher_player_id IS NOT NULL
  UNION ALL SELECT season, receiver_player_id, 0, 0, 1, ptd FROM c WHERE is_pass AND receiver_player_id IS NOT NULL)
SELECT season, player_id, CAST(sum(pa) AS BIGINT) AS pass_attempts, CAST(sum(ru) AS BIGINT) AS rushes,
  CAST(sum(tg) AS BIGINT) AS targets, CAST(sum(td) AS BIGINT) AS touchdowns
FROM r GROUP BY season, player_id
"""


def player_season_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-season efficiency rates of each player."""
    return analytics.player_season_rates(season_player_totals(spark, data_dir))


def red_zone_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-season red-zone pass attempts, rushes, targets and touchdowns."""
    return analytics.red_zone_opportunities(_plays(spark, data_dir))
