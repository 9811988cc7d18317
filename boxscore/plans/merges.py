"""Warehouse merge jobs over a feed folder: each merges the feed's rows into
the earlier-load state found beside it, writes the new version and returns
it read back; plus the merge and table count reports."""

from __future__ import annotations

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxscore import schemas
from boxscore.operators import conform, stats
from boxscore.operators.merge import ACTION, new_rows_only, run_time
from boxscore.operators.upserts import INJURY_KEY, new_injuries, update_run_state, upsert_player_games, \
    upsert_players
from boxscore.plans.rollups import PLAYER_GAME_ROWS_SQL
from boxscore.plans.staging import (
    CONFORM_PLAYER_GAME_SQL,
    ENFORCE_SPEC_LENIENT_SQL,
    LATEST_ROSTER_VERSION_SQL,
    PLAYER_DIMENSION_SQL,
)
from boxscore.sources.feeds import lacks_column
from boxscore.sources.paths import join_path, shared_work_dir
from boxscore.sources.tables import FeedTables
from boxscore.sources.warehouse import Warehouse

MERGE_COUNTS_SQL = f"""
WITH w AS ({LATEST_ROSTER_VERSION_SQL}),
s AS ({CONFORM_PLAYER_GAME_SQL}),
i AS (SELECT DISTINCT * FROM ({ENFORCE_SPEC_LENIENT_SQL}))
SELECT 'dim_player' AS table_name,
  CAST(count(*) FILTER (WHERE p.player_id IS NULL) AS BIGINT) AS inserted,
  CAST(count(*) FILTER (WHERE p.player_id IS NOT NULL) AS BIGINT) AS updated
FROM w LEFT JOIN prior_players p ON w.player_id = p.player_id
UNION ALL
SELECT 'fact_player_game',
  CAST(count(*) FILTER (WHERE f.game_id IS NULL) AS BIGINT),
  CAST(count(*) FILTER (WHERE f.game_id IS NOT NULL) AS BIGINT)
FROM s LEFT JOIN (SELECT DISTINCT game_id, player_id FROM prior_player_games) f
  ON s.game_id = f.game_id AND s.player_id = f.player_id
UNION ALL
SELECT 'fact_player_injury', CAST(count(*) AS BIGINT), CAST(0 AS BIGINT) FROM i
WHERE NOT EXISTS (SELECT 1 FROM prior_injuries p
  WHERE p.player_id IS NOT DISTINCT FROM i.player_id AND p.season IS NOT DISTINCT FROM i.season
    AND p.week IS NOT DISTINCT FROM i.week AND p.injury_type IS NOT DISTINCT FROM i.injury_type
    AND p.status IS NOT DISTINCT FROM i.status)
"""

TABLE_COUNTS_SQL = PLAYER_GAME_ROWS_SQL + f""",
m AS ({MERGE_COUNTS_SQL})
SELECT 'players' AS name, CAST((SELECT count(*) FROM ({PLAYER_DIMENSION_SQL})) AS BIGINT) AS rows
UNION ALL SELECT 'player_game', CAST((SELECT count(*) FROM pg) AS BIGINT)
UNION ALL SELECT 'injuries', CAST((SELECT count(*) FROM injury_reports) AS BIGINT)
UNION ALL SELECT 'dim_player', CAST((SELECT count(*) FROM prior_players)
  + (SELECT inserted FROM m WHERE table_name = 'dim_player') AS BIGINT)
UNION ALL SELECT 'fact_player_game', CAST((SELECT count(*) FROM prior_player_games)
  + (SELECT inserted FROM m WHERE table_name = 'fact_player_game') AS BIGINT)
UNION ALL SELECT 'fact_player_injury', CAST((SELECT count(*) FROM prior_injuries)
  + (SELECT inserted FROM m WHERE table_name = 'fact_player_injury') AS BIGINT)
"""


class WholeFeedSources:
    """The merge sources built from a whole feed folder: winning player
    versions (checked strictly), conformed player games and leniently typed
    injury lines."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.tables = FeedTables(spark, data_dir)
        self.spark, self.data_dir = spark, data_dir

    def player_versions(self) -> DataFrame:
        return conform.player_versions(self.tables.rosters())

    def winners(self) -> DataFrame:
        staged = conform.enforce_strict(conform.conform_players(self.player_versions()), schemas.STG_PLAYERS)
        winners = conform.latest_per_key(staged, ["player_id"], "src_seq")
        # A feed without birth dates says nothing about the stored ones.
        absent = lacks_column(self.spark, self.data_dir, "rosters", "birth_date")
        return winners.drop("birth_date") if absent else winners

    def player_game_rows(self) -> DataFrame:
        return stats.player_game_stats(self.tables.plays())

    def player_games(self) -> DataFrame:
        return conform.enforce_strict(conform.conform_player_game(self.player_game_rows()),
                                      schemas.STG_PLAYER_GAME)

    def injuries(self) -> DataFrame:
        return conform.enforce_lenient(conform.conform_injuries(self.tables.injury_reports()),
                                       schemas.STG_INJURIES)


def _warehouse(spark: SparkSession, name: str, work_dir: str | None) -> Warehouse:
    return Warehouse(spark, join_path(work_dir or shared_work_dir(spark, name), "warehouse"))


def upsert_players_job(spark: SparkSession, data_dir: str, ts: datetime | None = None,
                       work_dir: str | None = None) -> DataFrame:
    """Merge the roster feed's winning versions into the stored player
    dimension; the merged dimension as written."""
    src = WholeFeedSources(spark, data_dir)
    merged = upsert_players(src.tables.prior("dim_player"), src.winners(), run_time(ts))
    wh = _warehouse(spark, "upsert_players", work_dir)
    wh.write("dim_player", merged.drop(ACTION))
    return wh.read("dim_player")


def upsert_player_games_job(spark: SparkSession, data_dir: str, ts: datetime | None = None,
                            work_dir: str | None = None) -> DataFrame:
    """Merge the play feed's player-game stats into the stored fact; the
    merged fact as written."""
    src = WholeFeedSources(spark, data_dir)
    merged = upsert_player_games(src.tables.prior("fact_player_game"), src.player_games(), run_time(ts))
    wh = _warehouse(spark, "upsert_player_games", work_dir)
    wh.write("fact_player_game", merged.drop(ACTION))
    return wh.read("fact_player_game")


def _injury_job(spark: SparkSession, data_dir: str, mode: str, ts: datetime | None,
                work_dir: str | None) -> DataFrame:
    """Add injury lines to the fact in ``work_dir``, which starts from the
    stored one; later runs there write only what they add."""
    src = WholeFeedSources(spark, data_dir)
    root = join_path(work_dir or shared_work_dir(spark, f"injuries_{mode}"), "warehouse")
    wh = Warehouse(spark, root, {"fact_player_injury": src.tables.prior("fact_player_injury")})
    lines = src.injuries()
    wh.append("fact_player_injury", new_injuries(wh.read_matching("fact_player_injury", lines), lines, run_time(ts), mode))
    return wh.read("fact_player_injury")


def append_injuries_job(spark: SparkSession, data_dir: str, ts: datetime | None = None,
                        work_dir: str | None = None) -> DataFrame:
    """Append every typed injury line to the stored injury fact."""
    return _injury_job(spark, data_dir, "append", ts, work_dir)


def insert_new_injuries_job(spark: SparkSession, data_dir: str, ts: datetime | None = None,
                            work_dir: str | None = None) -> DataFrame:
    """Add only the injury lines the stored injury fact does not hold."""
    return _injury_job(spark, data_dir, "insert_new", ts, work_dir)


def update_run_state_job(spark: SparkSession, data_dir: str, pipeline_name: str = "pbp_load",
                         ts: datetime | None = None, last_game: date | DataFrame | None = None,
                         work_dir: str | None = None) -> DataFrame:
    """Record a run of ``pipeline_name`` in the stored run state.  The last
    game date defaults to the latest scheduled date of the play feed's
    player-game rows."""
    t = FeedTables(spark, data_dir)
    if last_game is None:
        last_game = stats.last_game_date(stats.attach_game_dates(stats.player_game_stats(t.plays()),
                                                                 t.schedules()))
    state = update_run_state(t.prior("meta_run_state"), pipeline_name, run_time(ts), last_game)
    wh = _warehouse(spark, "run_state", work_dir)
    wh.write("meta_run_state", state.drop(ACTION))
    return wh.read("meta_run_state")


def _key_match_counts(source: DataFrame, target: DataFrame, key: list[str]) -> DataFrame:
    """One row: inserted (source keys the target lacks) and updated (source
    keys it holds), for a source with one row per key.  Only key columns are
    joined; the merged table itself is never built."""
    held = target.select(*key).distinct().withColumn("_held", F.lit(True))
    joined = source.select(*key).join(held, key, "left")
    return joined.agg(
        F.count(F.when(F.col("_held").isNull(), 1)).alias("inserted"),
        F.count(F.when(F.col("_held"), 1)).alias("updated"),
    )


def _merge_counts(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    src = WholeFeedSources(spark, data_dir)
    new_lines = new_rows_only(src.tables.prior("fact_player_injury"), src.injuries(), INJURY_KEY)
    return {
        "dim_player": _key_match_counts(src.winners(), src.tables.prior("dim_player"), ["player_id"]),
        "fact_player_game": _key_match_counts(src.player_games(), src.tables.prior("fact_player_game"),
                                              ["game_id", "player_id"]),
        "fact_player_injury": new_lines.agg(F.count(F.lit(1)).alias("inserted"),
                                            F.lit(0).cast("bigint").alias("updated")),
    }


def merge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each warehouse merge would insert and update (a matched key
    counts once, changed or not), from key-only joins."""
    parts = [
        df.select(F.lit(name).alias("table_name"), "inserted", "updated")
        for name, df in _merge_counts(spark, data_dir).items()
    ]
    return reduce(DataFrame.unionByName, parts)


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the transformed outputs and of each warehouse table
    after a whole-table load (stored rows plus rows the merge inserts)."""
    src = WholeFeedSources(spark, data_dir)

    def count_of(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("name"), "rows")

    parts = [
        count_of("players", src.player_versions()),
        count_of("player_game", src.player_game_rows()),
        count_of("injuries", conform.injury_fact(src.tables.injury_reports())),
    ]
    for name, counts in _merge_counts(spark, data_dir).items():
        stored = src.tables.prior(name).agg(F.count(F.lit(1)).alias("n"))
        added = counts.select(F.col("inserted").alias("n"))
        parts.append(stored.unionByName(added).agg(F.sum("n").cast("bigint").alias("rows"))
                     .select(F.lit(name).alias("name"), "rows"))
    return reduce(DataFrame.unionByName, parts)


# Reference SQL for the merge jobs' rows apart from the audit timestamps,
# which carry the run time (tests compare with those columns dropped).
UPSERT_PLAYERS_ROWS_SQL = f"""
WITH w AS ({LATEST_ROSTER_VERSION_SQL})
SELECT coalesce(w.player_id, p.player_id) AS player_id,
  CASE WHEN w.player_id IS NOT NULL THEN w.first_name ELSE p.first_name END AS first_name,
  CASE WHEN w.player_id IS NOT NULL THEN w.last_name ELSE p.last_name END AS last_name,
  CASE WHEN w.player_id IS NOT NULL THEN w.full_name ELSE p.full_name END AS full_name,
  CASE WHEN w.player_id IS NOT NULL THEN w.position ELSE p.position END AS position,
  CASE WHEN w.player_id IS NOT NULL THEN w.birth_date ELSE p.birth_date END AS birth_date,
  p.height_cm, p.weight_kg,
  CAST(CASE WHEN w.player_id IS NOT NULL THEN 1 ELSE p.active END AS TINYINT) AS active,
  p.current_team_id
FROM w FULL JOIN prior_players p ON w.player_id = p.player_id
"""

UPSERT_PLAYER_GAMES_ROWS_SQL = f"""
WITH s AS ({CONFORM_PLAYER_GAME_SQL})
SELECT coalesce(s.game_id, f.game_id) AS game_id, coalesce(s.player_id, f.player_id) AS player_id,
  f.team_id, f.opponent_team_id, f.date_key,
  CASE WHEN f.game_id IS NULL THEN 0 ELSE f.snaps END AS snaps,
  CASE WHEN s.game_id IS NULL THEN f.pass_attempts ELSE s.pass_attempts END AS pass_attempts,
  CASE WHEN s.game_id IS NULL THEN f.pass_completions ELSE s.completions END AS pass_completions,
  CASE WHEN s.game_id IS NULL THEN f.pass_yards ELSE s.pass_yards END AS pass_yards,
  CASE WHEN s.game_id IS NULL THEN f.pass_tds ELSE s.pass_tds END AS pass_tds,
  CASE WHEN s.game_id IS NULL THEN f.interception ELSE s.interception END AS interception,
  CASE WHEN s.game_id IS NULL THEN f.rush_attempts ELSE s.rush_attempts END AS rush_attempts,
  CASE WHEN s.game_id IS NULL THEN f.rush_yards ELSE s.rush_yards END AS rush_yards,
  CASE WHEN s.game_id IS NULL THEN f.rush_tds ELSE s.rush_tds END AS rush_tds,
  CASE WHEN s.game_id IS NULL THEN f.receptions ELSE s.receptions END AS receptions,
  CASE WHEN s.game_id IS NULL THEN f.rec_yards ELSE s.rec_yards END AS rec_yards,
  CASE WHEN s.game_id IS NULL THEN f.rec_tds ELSE s.rec_tds END AS rec_tds,
  CASE WHEN s.game_id IS NULL THEN f.total_tds ELSE s.total_tds END AS total_tds,
  CASE WHEN s.game_id IS NULL THEN f.fumbles ELSE s.fumbles END AS fumbles,
  CASE WHEN f.game_id IS NULL THEN CAST(0 AS DECIMAL(6, 2)) ELSE f.fantasy_points END AS fantasy_points
FROM s FULL JOIN prior_player_games f ON s.game_id = f.game_id AND s.player_id = f.player_id
"""

APPEND_INJURIES_ROWS_SQL = f"""
SELECT player_id, season, week, injury_type, status FROM prior_injuries
UNION ALL
SELECT player_id, season, week, injury_type, status FROM ({ENFORCE_SPEC_LENIENT_SQL})
"""

INSERT_NEW_INJURIES_ROWS_SQL = f"""
WITH i AS (SELECT DISTINCT * FROM ({ENFORCE_SPEC_LENIENT_SQL}))
SELECT player_id, season, week, injury_type, status FROM prior_injuries
UNION ALL
SELECT player_id, season, week, injury_type, status FROM i
WHERE NOT EXISTS (SELECT 1 FROM prior_injuries p
  WHERE p.player_id IS NOT DISTINCT FROM i.player_id AND p.season IS NOT DISTINCT FROM i.season
    AND p.week IS NOT DISTINCT FROM i.week AND p.injury_type IS NOT DISTINCT FROM i.injury_type
    AND p.status IS NOT DISTINCT FROM i.status)
"""
