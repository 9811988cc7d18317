"""Jobs that rebuild, refresh and complete a warehouse."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxscore.operators import completion, conform, games, histories, stats
from boxscore.operators.merge import ACTION, run_time
from boxscore.operators.sizing import bounded_broadcast
from boxscore.operators.upserts import add_injuries, fact_updates, update_run_state, upsert_player_games, upsert_players
from boxscore.plans.merges import UPSERT_PLAYER_GAMES_ROWS_SQL, UPSERT_PLAYERS_ROWS_SQL, WholeFeedSources
from boxscore.plans.season import open_warehouse
from boxscore.plans.staging import CONFORM_PLAYER_GAME_SQL
from boxscore.schemas import STG_PLAYERS, WAREHOUSE
from boxscore.sources.paths import join_path, shared_work_dir
from boxscore.sources.warehouse import Warehouse

PIPELINE = "pbp_load"
_KEY = ["game_id", "player_id"]

REFRESH_CHANGED_GAMES_SQL = f"""
WITH due AS (SELECT DISTINCT game_id FROM plays WHERE ingested_at > coalesce(
    (SELECT max(last_run_at) FROM prior_run_state WHERE pipeline_name = 'pbp_load'), TIMESTAMP '0001-01-01'))
SELECT s.game_id, s.player_id, s.pass_attempts, s.completions AS pass_completions, s.pass_yards, s.pass_tds, s.interception, s.rush_attempts,
  s.rush_yards, s.rush_tds, s.receptions, s.rec_yards, s.rec_tds, s.total_tds, s.fumbles,
  CASE WHEN EXISTS (SELECT 1 FROM prior_player_games f WHERE f.game_id = s.game_id AND f.player_id = s.player_id)
    THEN 'updated' ELSE 'inserted' END AS action
FROM ({CONFORM_PLAYER_GAME_SQL}) s WHERE s.game_id IN (SELECT game_id FROM due)
"""

COMPLETE_PLAYER_GAMES_SQL = f"""
WITH f AS ({UPSERT_PLAYER_GAMES_ROWS_SQL}),
c AS (SELECT game_id, posteam, list_distinct([CASE WHEN pass_attempt = 1 THEN passer_player_id END,
    CASE WHEN rush_attempt = 1 THEN rusher_player_id END, CASE WHEN complete_pass = 1 THEN receiver_player_id END]) AS ids
  FROM plays WHERE game_id IS NOT NULL AND posteam IS NOT NULL),
v AS (SELECT game_id, player_id, posteam, count(*) AS n FROM (SELECT game_id, posteam, unnest(ids) AS player_id FROM c) WHERE player_id IS NOT NULL GROUP BY ALL),
o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY game_id, player_id ORDER BY n DESC, posteam) AS r FROM v) WHERE r = 1),
g AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY updated_at DESC) AS r FROM schedules) WHERE r = 1),
x AS (SELECT f.game_id, f.player_id, coalesce(f.team_id, t.team_id) AS team_id, f.opponent_team_id,
    coalesce(f.date_key, CAST(strftime(g.gameday, '%Y%m%d') AS INTEGER)) AS date_key, h.team_id AS home, a.team_id AS away
  FROM f LEFT JOIN o ON f.game_id = o.game_id AND f.player_id = o.player_id LEFT JOIN teams t ON o.posteam = t.team_abbr
    LEFT JOIN g ON f.game_id = g.game_id LEFT JOIN teams h ON g.home_team = h.team_abbr LEFT JOIN teams a ON g.away_team = a.team_abbr)
SELECT game_id, player_id, team_id, coalesce(opponent_team_id, CASE team_id WHEN home THEN away WHEN away THEN home END) AS opponent_team_id, date_key FROM x
"""

TEAM_POSSESSION_TIME_SQL = r"""
WITH g AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY updated_at DESC) AS r FROM schedules) WHERE r = 1 AND game_status = 'final'),
s AS (SELECT game_id, home_team AS team FROM g UNION ALL SELECT game_id, away_team FROM g),
d AS (SELECT game_id, posteam, trim(time_of_possession, ' ') AS t FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id, drive ORDER BY ingested_at DESC) AS r FROM drives) WHERE r = 1 AND posteam IS NOT NULL),
x AS (SELECT game_id, posteam, CASE WHEN regexp_full_match(t, '[0-9]+:[0-5][0-9]')
    THEN CAST(split_part(t, ':', 1) AS INTEGER) * 60 + CAST(split_part(t, ':', 2) AS INTEGER) END AS n FROM d)
SELECT s.game_id, t.team_id, CAST(sum(x.n) AS INTEGER) AS time_of_possession_sec, count(x.game_id) AS drives, count(x.game_id) - count(x.n) AS unreadable
FROM s LEFT JOIN teams t ON s.team = t.team_abbr LEFT JOIN x ON s.game_id = x.game_id AND s.team = x.posteam GROUP BY s.game_id, t.team_id
"""

COMPLETE_PLAYERS_SQL = f"""
WITH r AS (SELECT r.*, t.team_id FROM rosters r LEFT JOIN teams t ON r.team = t.team_abbr),
n AS (SELECT player_id, arg_max(height, (season, src_seq)) FILTER (WHERE height IS NOT NULL) AS height,
    arg_max(weight, (season, src_seq)) FILTER (WHERE weight IS NOT NULL) AS weight,
    arg_max(team_id, (season, src_seq)) FILTER (WHERE team_id IS NOT NULL) AS team_id FROM r GROUP BY player_id)
SELECT p.player_id, coalesce(CAST(round(n.height * 2.54) AS INTEGER), p.height_cm) AS height_cm,
  coalesce(CAST(round(n.weight * 0.45359237) AS INTEGER), p.weight_kg) AS weight_kg, coalesce(n.team_id, p.current_team_id) AS current_team_id
FROM ({UPSERT_PLAYERS_ROWS_SQL}) p LEFT JOIN n ON p.player_id = n.player_id
"""

REPAIR_INJURY_HISTORY_SQL = """
SELECT player_id, season, week, injury_type, status, min(created_at) AS created_at FROM prior_injuries
WHERE player_id IS NULL OR player_id NOT IN ('None', 'nan') GROUP BY ALL
"""


def _open(spark: SparkSession, data_dir: str, name: str, work_dir: str | None) -> Warehouse:
    return open_warehouse(spark, join_path(work_dir or shared_work_dir(spark, name), "warehouse"), data_dir)


def rebuild_warehouse(spark: SparkSession, data_dir: str, ts: datetime | None = None, work_dir: str | None = None) -> DataFrame:
    """Reset the warehouse and fill its eleven tables from the feeds, all
    seasons at once; one row per table with its row count.

    Tables are written in order of dependence.  Facts come from the staged
    rows, so plays are rolled up once.  The run state is empty until all else
    is in place: a rebuild that stops leaves no record of a run.
    """
    ts = run_time(ts)
    wh, src = _open(spark, data_dir, "rebuild", work_dir), WholeFeedSources(spark, data_dir)
    t = src.tables
    schedules, teams = t.schedules(), t.teams()
    wh.reset()
    rows = {}
    for name, table in {
        "dim_date": games.date_dimension(schedules),
        "dim_team": games.team_dimension(teams),
        "dim_game": games.game_dimension(schedules, teams, ts),
        "stg_players": conform.enforce_strict(conform.conform_players(src.player_versions()), STG_PLAYERS),
        "stg_player_game": src.player_games(),
        "stg_injuries": src.injuries(),
        "fact_team_game": games.team_game_facts(t.plays(), schedules, teams, ts),
    }.items():
        rows[name] = wh.write_counted(name, table)
    staged = wh.read("stg_player_game")
    for name, merged in {
        "dim_player": upsert_players(wh.read("dim_player"), conform.latest_per_key(wh.read("stg_players"), ["player_id"], "src_seq"), ts),
        "fact_player_game": upsert_player_games(wh.read("fact_player_game"), staged, ts),
        "fact_player_injury": add_injuries(wh.read("fact_player_injury"), wh.read("stg_injuries"), ts),
    }.items():
        rows[name] = wh.write_merge(name, merged)["rows_after"]
    last_game = stats.last_game_date(stats.attach_game_dates(staged, schedules))
    rows["meta_run_state"] = wh.write_merge("meta_run_state", update_run_state(wh.read("meta_run_state"), PIPELINE, ts, last_game))["rows_after"]
    return spark.createDataFrame([(name, rows[name]) for name in WAREHOUSE], "table_name string, rows bigint")


def refresh_changed_games(spark: SparkSession, data_dir: str, ts: datetime | None = None, work_dir: str | None = None,
                          pipeline_name: str = PIPELINE) -> DataFrame:
    """Recompute the games whose plays arrived since the last recorded run, and
    merge them into the player-game fact; the merged rows, each 'inserted' or
    'updated'.

    The last run's time is a filter of the scan that finds the games; only
    their plays are rolled up, and only their seasons' part of the stored fact
    is rewritten.  The run is recorded after the merge, with the latest game
    date known so far.
    """
    ts, wh = run_time(ts), _open(spark, data_dir, "refresh", work_dir)
    plays = WholeFeedSources(spark, data_dir).tables.plays().where("game_id IS NOT NULL")
    state = wh.read("meta_run_state").where(F.col("pipeline_name") == pipeline_name)
    last = state.select("last_run_at", "last_game_date").first()
    new = plays if last is None or last.last_run_at is None else plays.where(F.expr(f"ingested_at > to_timestamp_ntz('{last.last_run_at}')"))
    due = plays.join(bounded_broadcast(new.select("game_id").distinct()), "game_id", "left_semi")
    staged = conform.enforce_strict(conform.conform_player_game(stats.player_game_stats(due)), WAREHOUSE["stg_player_game"])
    staged = wh.write("stg_player_game", staged)
    # Versions are never changed, so this goes on reading the fact as it was.
    held = wh.read("fact_player_game").select(*_KEY, F.lit(True).alias("_held")).distinct()
    wh.merge("fact_player_game", staged, lambda target, source: upsert_player_games(target, source, ts))
    game_date = due.agg(F.max(F.to_date("game_date")).alias("last_game_date"))
    if last is not None:
        game_date = game_date.select(F.greatest("last_game_date", F.lit(last.last_game_date).cast("date")).alias("last_game_date"))
    wh.write("meta_run_state", update_run_state(wh.read("meta_run_state"), pipeline_name, ts, game_date).drop(ACTION))
    keys = staged.select(_KEY)
    merged = wh.read("fact_player_game").join(keys, _KEY, "left_semi").join(held.join(keys, _KEY, "left_semi"), _KEY, "left")
    return merged.select(*_KEY, *fact_updates(), F.when(F.col("_held"), "updated").otherwise("inserted").alias("action"))


def complete_player_games(spark: SparkSession, data_dir: str, ts: datetime | None = None, work_dir: str | None = None) -> DataFrame:
    """Merge the play feed into the player-game fact and fill in its dates,
    teams and opponents; these columns as stored."""
    ts, src = run_time(ts), WholeFeedSources(spark, data_dir)
    t, wh = src.tables, _open(spark, data_dir, "complete", work_dir)
    fact = upsert_player_games(wh.read("fact_player_game"), src.player_games(), ts).drop(ACTION)
    game_dim, team_dim = games.game_dimension(t.schedules(), t.teams(), ts), games.team_dimension(t.teams())
    stored = wh.write("fact_player_game", completion.complete_player_games(fact, t.plays(), game_dim, team_dim))
    return stored.select(*_KEY, "team_id", "opponent_team_id", "date_key")


def team_possession_time(spark: SparkSession, data_dir: str, ts: datetime | None = None, work_dir: str | None = None) -> DataFrame:
    """Store each team's time of possession in the team-game fact, and report
    the drives it comes from."""
    t = WholeFeedSources(spark, data_dir).tables
    wh = _open(spark, data_dir, "possession", work_dir)
    stored = wh.write("fact_team_game", games.team_game_facts(t.plays(), t.schedules(), t.teams(), run_time(ts), t.drives()))
    ids = t.teams().select("team_id", F.col("team_abbr").alias("team"))
    counts = games.possession_times(t.drives()).join(ids, "team").select("game_id", "team_id", "drives", "unreadable")
    found = stored.select("game_id", "team_id", "time_of_possession_sec").join(counts, ["game_id", "team_id"], "left")
    return found.select("game_id", "team_id", "time_of_possession_sec", *(F.coalesce(x, F.lit(0)).alias(x) for x in ("drives", "unreadable")))


def complete_players(spark: SparkSession, data_dir: str, ts: datetime | None = None, work_dir: str | None = None) -> DataFrame:
    """Merge the roster feed into the player dimension and fill in heights,
    weights and current teams; these columns as stored."""
    src = WholeFeedSources(spark, data_dir)
    t, wh = src.tables, _open(spark, data_dir, "players", work_dir)
    players = upsert_players(wh.read("dim_player"), src.winners(), run_time(ts)).drop(ACTION)
    stored = wh.write("dim_player", completion.complete_players(players, t.rosters(), games.team_dimension(t.teams())))
    return stored.select("player_id", "height_cm", "weight_kg", "current_team_id")


def repair_injury_history(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Take lines without a player and repeated lines out of the stored injury
    fact; the mended fact.  What is taken out goes to ``removed_injuries``,
    with its reason, before the fact is written."""
    wh = _open(spark, data_dir, "repair", work_dir)
    rows = histories.sorted_out_injuries(wh.read("fact_player_injury"))
    wh.write("removed_injuries", rows.where("reason IS NOT NULL"))
    return wh.write("fact_player_injury", rows.where("reason IS NULL").drop("reason"))
