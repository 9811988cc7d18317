"""The season job: land the feeds, transform them, load the warehouse.

* :func:`run_transform` writes the three transformed outputs of one season
  (players, player games, injuries), each partitioned by the season it was
  loaded for, so a rerun replaces only that season.  The branches run side
  by side and a failing branch does not stop the others.
* :func:`run_load` conforms and stages one season's outputs, merges them into
  the warehouse and records the run.  Players and player games are required
  and checked before any write, and only outputs this run's transform wrote
  are used; injury problems only warn.  Run state is written last, so a
  stopped load never looks complete; rerunning converges to the result of
  one complete run.
* :func:`season_etl` chains landing, transform and load and maps failures to
  an outcome and an exit status.
"""

from __future__ import annotations

import logging
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from typing import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from boxscore import schemas
from boxscore.operators import conform, quality, stats
from boxscore.operators.conform import latest_per_key
from boxscore.operators.merge import run_time
from boxscore.operators.upserts import new_injuries, update_run_state, upsert_player_games, upsert_players
from boxscore.sources.feeds import absent_columns, clear_partition, MissingInputError, ingest_injuries, ingest_plays, ingest_rosters, \
    load_season, season_scan
from boxscore.sources.paths import join_path, shared_work_dir
from boxscore.sources.tables import FeedTables
from boxscore.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

BRANCHES = ("players", "player_game", "injuries")
SUMMARY_TABLES = ("dim_player", "fact_player_game", "fact_player_injury", "meta_run_state")
SUMMARY_SCHEMA = StructType([
    StructField("table_name", StringType()), StructField("rows_after", LongType()),
    StructField("inserted", LongType()), StructField("updated", LongType()),
])
STATUS_SCHEMA = StructType([
    StructField("branch", StringType()), StructField("status", StringType()),
    StructField("rows", LongType()),
])
STEPS = ("stage", "upsert_players", "upsert_player_games", "injuries", "run_state")
# Staged player games also carry the game's date key, for the run record.
STAGED_PLAYER_GAME_SCHEMA = StructType(
    schemas.STG_PLAYER_GAME.schema.fields + [StructField("date_key", schemas.INT)]
)


class LoadStopped(RuntimeError):
    """A load was asked to stop after a given step (used to exercise restarts)."""


class WarehouseWriteError(RuntimeError):
    """A warehouse write failed; tables merged before it stay merged."""


# --------------------------------------------------------------------------
# Inputs of one season
# --------------------------------------------------------------------------


class SeasonInputs:
    """Where a season's roster, play and injury rows come from."""

    def rosters(self, season: int) -> DataFrame:
        raise NotImplementedError

    def plays(self, season: int) -> DataFrame:
        raise NotImplementedError

    def injuries(self, season: int) -> DataFrame:
        raise NotImplementedError


class FeedSeasonInputs(SeasonInputs):
    """A season read straight from the raw feed folder (partition pruning
    applies when the feeds are partitioned by season)."""

    def __init__(self, spark: SparkSession, feed_dir: str):
        self.tables = FeedTables(spark, feed_dir)

    def rosters(self, season: int) -> DataFrame:
        return self.tables.roster_lines().where(F.col("season") == season)

    def plays(self, season: int) -> DataFrame:
        return self.tables.plays().where(F.col("season") == season)

    def injuries(self, season: int) -> DataFrame:
        reports = self.tables.injury_reports()
        return reports.where(load_season("season", season) == season)


class LandedSeasonInputs(SeasonInputs):
    """A season read from landed, season-partitioned feeds; an absent
    season partition raises :class:`MissingInputError`."""

    def __init__(self, spark: SparkSession, plays_dir: str, rosters_dir: str, injuries_dir: str):
        self.spark = spark
        self.dirs = {"plays": plays_dir, "rosters": rosters_dir, "injuries": injuries_dir}

    def rosters(self, season: int) -> DataFrame:
        return season_scan(self.spark, self.dirs["rosters"], season, True)

    def plays(self, season: int) -> DataFrame:
        return season_scan(self.spark, self.dirs["plays"], season, True)

    def injuries(self, season: int) -> DataFrame:
        return season_scan(self.spark, self.dirs["injuries"], season, True, partition_col="load_season")


# --------------------------------------------------------------------------
# Transform
# --------------------------------------------------------------------------


# Transformed outputs are partitioned by the season they were loaded for
# (injury lines keep their own ``season`` text column).
PART = "load_season"


def _write_season(df: DataFrame, out_dir: str, season: int) -> int:
    """Write one season's rows under ``out_dir`` partitioned by
    ``load_season``, replacing only that season; returns the rows written."""
    obs = Observation(f"rows_{uuid.uuid4().hex[:12]}")
    (
        df.withColumn(PART, F.lit(int(season)))
        .observe(obs, F.count(F.lit(1)).alias("rows"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PART)
        .parquet(out_dir)
    )
    rows = int(obs.get["rows"])
    if not rows:
        clear_partition(df, out_dir, PART, season)
    return rows


Branch = tuple[Callable[[int], DataFrame], Callable[[DataFrame], DataFrame]]


def transform_branches(inputs: SeasonInputs) -> dict[str, Branch]:
    """The three transform branches: where a season's rows come from, and
    what becomes of them."""
    return {
        "players": (inputs.rosters, conform.player_versions),
        "player_game": (inputs.plays, stats.player_game_stats),
        "injuries": (inputs.injuries, conform.injury_fact),
    }


def run_transform(spark: SparkSession, inputs: SeasonInputs, out_dir: str, season: int) -> DataFrame:
    """Run the season transform; one status row per branch.

    A branch with no input rows is 'skipped', one that raises is 'failed'
    (and does not stop the others), otherwise 'ok' with the rows written.
    Outputs of other seasons stay unchanged; rerunning replaces this one.
    """
    def run_branch(item: tuple[str, Branch]) -> tuple[str, str, int]:
        branch, (read, build) = item
        try:
            rows = read(season)
            written = _write_season(build(rows), join_path(out_dir, branch), season)
            return branch, ("ok" if written or not rows.isEmpty() else "skipped"), written
        except MissingInputError as e:
            log.warning("transform branch %s skipped: %s", branch, e)
            return branch, "skipped", 0
        except Exception as e:  # a failed branch is reported, not raised
            log.error("transform branch %s failed: %s", branch, e)
            return branch, "failed", 0

    # The branches are independent Spark jobs; submitting them together lets
    # the scheduler run them side by side on the cluster.
    branches = list(transform_branches(inputs).items())
    with ThreadPoolExecutor(max_workers=len(branches)) as pool:
        results = list(pool.map(run_branch, branches))
    return spark.createDataFrame(results, STATUS_SCHEMA)


# --------------------------------------------------------------------------
# Load
# --------------------------------------------------------------------------


def open_warehouse(spark: SparkSession, root: str, prior_dir: str | None = None) -> Warehouse:
    """A warehouse at ``root``.  Tables not written yet start from the
    earlier-load state found in ``prior_dir`` (read in place), or empty."""
    bases = {}
    if prior_dir:
        tables = FeedTables(spark, prior_dir)
        bases = {name: tables.prior(name) for name in schemas.PRIOR_TABLES}
    return Warehouse(spark, root, bases)


@dataclass
class LoadOptions:
    pipeline_name: str = "pbp_load"
    injury_mode: str = "insert_new"
    skip_injuries: bool = False
    stop_after: str | None = None  # one of STEPS; raises LoadStopped after it


@dataclass
class LoadResult:
    summary: dict[str, dict[str, int]] = field(default_factory=dict)
    staged: dict[str, int] = field(default_factory=dict)

    def as_rows(self) -> list[tuple[str, int, int, int]]:
        return [(t, self.summary[t]["rows_after"], self.summary[t]["inserted"], self.summary[t]["updated"])
                for t in SUMMARY_TABLES if t in self.summary]


def read_transformed(spark: SparkSession, transformed_dir: str, branch: str, season: int,
                     required: bool) -> DataFrame | None:
    """One season of a transformed branch, or None when an optional one is absent."""
    try:
        df = season_scan(spark, join_path(transformed_dir, branch), season, required, partition_col=PART, allow_empty=True)
    except MissingInputError:
        if required:
            raise
        return None
    return df.drop(PART)


def stage_season(wh: Warehouse, players: DataFrame, player_game: DataFrame, injuries: DataFrame | None,
                 game_dates: DataFrame | None = None, if_exists: str = "replace") -> dict[str, int]:
    """Replace (or, with ``if_exists``, append to or refuse to overwrite)
    the three staging tables with this run's rows.

    Players and player games are typed strictly (a value that does not fit
    fails the write, which then leaves no new version); injuries leniently.
    The injury lines the load drops or alters are written beside them.
    """
    spark = wh.spark
    staged_players = conform.enforce_strict(conform.conform_players(players), schemas.STG_PLAYERS)
    pg = player_game
    if game_dates is not None:
        pg = pg.join(game_dates, "game_id", "left")
    staged_pg = conform.enforce_strict(conform.conform_player_game(pg, wide=True), schemas.STG_PLAYER_GAME,
                                       keep_extra=("date_key",))
    if injuries is None:
        staged_inj = spark.createDataFrame([], schemas.STG_INJURIES.schema)
        quarantine = None
    else:
        staged_inj = conform.enforce_lenient(conform.conform_injuries(injuries), schemas.STG_INJURIES)
        quarantine = quality.injury_quarantine(injuries)
    writes = {"stg_players": staged_players, "stg_player_game": staged_pg, "stg_injuries": staged_inj}
    # Independent writes of separate tables, submitted together.
    with ThreadPoolExecutor(max_workers=len(writes) + 1) as pool:
        futures = {name: pool.submit(wh.write_staging, name, df, if_exists) for name, df in writes.items()}
        if quarantine is not None:
            futures["injury_quarantine"] = pool.submit(wh.write_counted, "injury_quarantine", quarantine)
        counts = {name: futures[name].result() for name in ("stg_players", "stg_player_game")}
        counts["stg_injuries"] = 0
        try:
            counts["stg_injuries"] = futures["stg_injuries"].result()
            if quarantine is not None:
                futures["injury_quarantine"].result()
        except Exception as e:  # injuries are optional: their errors only warn
            log.warning("injuries not staged: %s", e)
    return counts


def _guarded(step: str, fn):
    try:
        return fn()
    except (LoadStopped, MissingInputError):
        raise
    except Exception as e:
        raise WarehouseWriteError(f"{step}: {e}") from e


def run_load(spark: SparkSession, transformed_dir: str, wh: Warehouse, season: int,
             ts: datetime | None = None, schedules: DataFrame | None = None,
             options: LoadOptions | None = None, statuses: dict[str, str] | None = None) -> LoadResult:
    """Load one season into the warehouse and report per-table counts.

    ``statuses`` (branch -> status of this run's transform) makes the load
    use only outputs this run wrote: a branch that was skipped or failed
    counts as missing even if an older run left output for the season.
    """
    opts = options or LoadOptions()
    ts = run_time(ts)
    fresh = {b: (statuses is None or statuses.get(b) == "ok") for b in BRANCHES}
    for branch in ("players", "player_game"):
        if not fresh[branch]:
            raise MissingInputError(f"{branch} for season {season} was not produced by this run")
    players = read_transformed(spark, transformed_dir, "players", season, required=True)
    player_game = read_transformed(spark, transformed_dir, "player_game", season, required=True)
    injuries = None
    if not opts.skip_injuries and fresh["injuries"]:
        try:
            injuries = read_transformed(spark, transformed_dir, "injuries", season, required=False)
        except Exception as e:
            log.warning("injuries for %s not read: %s", season, e)
    game_dates = stats.game_date_keys(schedules) if schedules is not None else None
    result = LoadResult()

    def stop_check(step: str) -> None:
        if opts.stop_after == step:
            raise LoadStopped(f"stopped after {step}")

    result.staged = _guarded("stage", lambda: stage_season(wh, players, player_game, injuries, game_dates))
    stop_check("stage")

    winners = latest_per_key(wh.read("stg_players"), ["player_id"], "src_seq")
    if "birth_date" not in players.columns:  # absent from the feed: stored dates stay
        winners = winners.drop("birth_date")
    result.summary["dim_player"] = _guarded(
        "upsert_players",
        lambda: wh.merge("dim_player", winners, lambda t, s: upsert_players(t, s, ts)))
    stop_check("upsert_players")

    staged_pg = wh.read("stg_player_game", schema=STAGED_PLAYER_GAME_SCHEMA)
    result.summary["fact_player_game"] = _guarded(
        "upsert_player_games",
        lambda: wh.merge("fact_player_game", staged_pg, lambda t, s: upsert_player_games(t, s, ts)))
    stop_check("upsert_player_games")

    injury_summary = None
    if not opts.skip_injuries and injuries is not None and result.staged["stg_injuries"]:
        try:
            lines = wh.read("stg_injuries")
            held = wh.read_matching("fact_player_injury", lines)
            injury_summary = wh.append("fact_player_injury", new_injuries(held, lines, ts, opts.injury_mode))
        except Exception as e:  # injury errors only warn
            log.warning("injury load failed: %s", e)
    if injury_summary is None:
        rows = wh.read("fact_player_injury").count()
        injury_summary = {"rows_after": rows, "inserted": 0, "updated": 0}
    result.summary["fact_player_injury"] = injury_summary
    stop_check("injuries")

    last_game = stats.last_game_date(staged_pg)
    result.summary["meta_run_state"] = _guarded(
        "run_state",
        lambda: wh.write_merge("meta_run_state", update_run_state(
            wh.read("meta_run_state"), opts.pipeline_name, ts, last_game)))
    return result


def statuses_of(transform_result: DataFrame) -> dict[str, str]:
    """Branch -> status from a transform's three status rows."""
    return {r["branch"]: r["status"] for r in transform_result.collect()}


def summary_frame(spark: SparkSession, result: LoadResult) -> DataFrame:
    """The load summary as rows of (table_name, rows_after, inserted, updated)."""
    return spark.createDataFrame(result.as_rows(), SUMMARY_SCHEMA)


# --------------------------------------------------------------------------
# Whole-season entry points over a feed folder
# --------------------------------------------------------------------------


@dataclass
class SeasonRun:
    """Folders of one run: transformed outputs and the warehouse."""

    spark: SparkSession
    feed_dir: str
    work_dir: str
    _warehouse: Warehouse | None = None
    _statuses: dict[int, dict[str, str]] = field(default_factory=dict)

    @property
    def transformed_dir(self) -> str:
        return join_path(self.work_dir, "transformed")

    @property
    def warehouse(self) -> Warehouse:
        if self._warehouse is None:
            self._warehouse = open_warehouse(self.spark, join_path(self.work_dir, "warehouse"), self.feed_dir)
        return self._warehouse

    def transform(self, season: int) -> DataFrame:
        out = run_transform(self.spark, FeedSeasonInputs(self.spark, self.feed_dir),
                            self.transformed_dir, season)
        self._statuses[season] = statuses_of(out)
        return out

    def load(self, season: int, ts: datetime | None = None, options: LoadOptions | None = None,
             wh: Warehouse | None = None) -> LoadResult:
        schedules = FeedTables(self.spark, self.feed_dir).schedules()
        return run_load(self.spark, self.transformed_dir, wh or self.warehouse, season, ts,
                        schedules, options, self._statuses.get(season))


def _new_run(spark: SparkSession, feed_dir: str, name: str, work_dir: str | None) -> SeasonRun:
    return SeasonRun(spark, feed_dir, work_dir or shared_work_dir(spark, name))


def stage_tables(spark: SparkSession, feed_dir: str, season: int = 2024,
                 work_dir: str | None = None) -> DataFrame:
    """Transform one season and replace the staging tables with it; one row
    per staging table with the rows written."""
    run = _new_run(spark, feed_dir, "stage", work_dir)
    statuses = statuses_of(run.transform(season))
    for branch in ("players", "player_game"):
        if statuses[branch] != "ok":
            raise MissingInputError(f"{branch} for season {season} was not produced by this run")
    players = read_transformed(spark, run.transformed_dir, "players", season, True)
    pg = read_transformed(spark, run.transformed_dir, "player_game", season, True)
    inj = read_transformed(spark, run.transformed_dir, "injuries", season, False) if statuses["injuries"] == "ok" else None
    counts = stage_season(run.warehouse, players, pg, inj)
    schema = StructType([StructField("table_name", StringType()), StructField("rows", LongType())])
    return spark.createDataFrame(sorted(counts.items()), schema)


def run_transform_job(spark: SparkSession, feed_dir: str, season: int = 2024,
                      work_dir: str | None = None) -> DataFrame:
    """Transform one season of the feeds; branch statuses."""
    return _new_run(spark, feed_dir, "transform", work_dir).transform(season)


def run_load_job(spark: SparkSession, feed_dir: str, season: int = 2024, ts: datetime | None = None,
                 options: LoadOptions | None = None, work_dir: str | None = None) -> DataFrame:
    """Transform and load one season into a warehouse started from the
    feed folder's earlier-load state; per-table counts."""
    run = _new_run(spark, feed_dir, "load", work_dir)
    run.transform(season)
    return summary_frame(spark, run.load(season, ts, options))


def resume_load_after_stop(spark: SparkSession, feed_dir: str, season: int = 2024,
                           t1: datetime | None = None, t2: datetime | None = None,
                           work_dir: str | None = None) -> DataFrame:
    """A load that stops after the player upsert, then a full rerun; the
    rerun's counts."""
    t1 = run_time(t1)
    t2 = run_time(t2) if t2 is not None else t1 + timedelta(minutes=1)
    run = _new_run(spark, feed_dir, "resume", work_dir)
    run.transform(season)
    wh = run.warehouse
    try:
        run.load(season, t1, LoadOptions(stop_after="upsert_players"), wh)
    except LoadStopped as e:
        log.warning("first load stopped: %s", e)
    return summary_frame(spark, run.load(season, t2, LoadOptions(), wh))


def rerun_season_load(spark: SparkSession, feed_dir: str, season: int = 2024,
                      t1: datetime | None = None, t2: datetime | None = None,
                      options: LoadOptions | None = None, work_dir: str | None = None) -> DataFrame:
    """Two loads of the same season on unchanged input; the second's counts."""
    t1 = run_time(t1)
    t2 = run_time(t2) if t2 is not None else t1 + timedelta(minutes=1)
    run = _new_run(spark, feed_dir, "rerun", work_dir)
    run.transform(season)
    wh = run.warehouse
    run.load(season, t1, options, wh)
    return summary_frame(spark, run.load(season, t2, options, wh))


def backfill_seasons(spark: SparkSession, feed_dir: str, seasons: tuple[int, ...] = tuple(range(2019, 2026)),
                     start: datetime | None = None, options: LoadOptions | None = None,
                     work_dir: str | None = None) -> DataFrame:
    """Load every season in ascending order, each on the warehouse the
    previous load left; rows after the last load and counts summed.  A
    season without required input is reported and skipped."""
    start = run_time(start)
    run = _new_run(spark, feed_dir, "backfill", work_dir)
    wh = run.warehouse
    totals: dict[str, dict[str, int]] = {}
    for i, season in enumerate(sorted(seasons)):
        run.transform(season)
        try:
            res = run.load(season, start + timedelta(minutes=i), options, wh)
        except MissingInputError as e:
            # A load missing required input fails before writing anything, so
            # skipping it leaves the warehouse exactly as that load would.
            log.warning("season %s not loaded: %s", season, e)
            continue
        for t, m in res.summary.items():
            acc = totals.setdefault(t, {"rows_after": 0, "inserted": 0, "updated": 0})
            acc["rows_after"] = m["rows_after"]
            acc["inserted"] += m["inserted"]
            acc["updated"] += m["updated"]
    for t in SUMMARY_TABLES:  # without any loaded season, what was stored
        if t not in totals:
            totals[t] = {"rows_after": wh.read(t).count(), "inserted": 0, "updated": 0}
    return summary_frame(spark, LoadResult(summary=totals))


# Outcome of a season job and its process exit status.
EXIT_STATUS = {"success": 0, "error": 1, "missing input": 2, "write error": 3}


@dataclass
class SeasonOutcome:
    outcome: str
    summary: DataFrame | None

    @property
    def exit_status(self) -> int:
        return EXIT_STATUS[self.outcome]


def season_etl_run(spark: SparkSession, feed_dir: str, season: int = 2025, ts: datetime | None = None,
                   options: LoadOptions | None = None, work_dir: str | None = None) -> SeasonOutcome:
    """Land the season's three feeds, transform and load them."""
    work = work_dir or shared_work_dir(spark, "season")
    landed = {k: join_path(work, "landed", k) for k in ("plays", "rosters", "injuries")}
    try:
        needed = {"plays": schemas.PLAY_STAT_COLUMNS, "rosters": schemas.ROSTER_KEY_COLUMNS}
        if absent := absent_columns(spark, feed_dir, needed):
            raise MissingInputError(f"required columns absent: {', '.join(absent)}")
        ingest_plays(spark, feed_dir, landed["plays"], [season])
        ingest_rosters(spark, feed_dir, landed["rosters"], [season])
        if not (options and options.skip_injuries):
            try:
                ingest_injuries(spark, feed_dir, landed["injuries"], [season])
            except Exception as e:  # injuries are optional: their errors only warn
                log.warning("injuries not landed: %s", e)
        inputs = LandedSeasonInputs(spark, landed["plays"], landed["rosters"], landed["injuries"])
        transformed = join_path(work, "transformed")
        statuses = statuses_of(run_transform(spark, inputs, transformed, season))
        wh = open_warehouse(spark, join_path(work, "warehouse"), feed_dir)
        schedules = FeedTables(spark, feed_dir).schedules()
        result = run_load(spark, transformed, wh, season, ts, schedules, options, statuses)
        return SeasonOutcome("success", summary_frame(spark, result))
    except MissingInputError as e:
        log.error("missing input: %s", e)
        return SeasonOutcome("missing input", None)
    except WarehouseWriteError as e:
        log.error("write error: %s", e)
        return SeasonOutcome("write error", None)
    except Exception as e:
        log.error("season job failed: %s", e)
        return SeasonOutcome("error", None)


def season_etl(spark: SparkSession, feed_dir: str, season: int = 2025, ts: datetime | None = None,
               options: LoadOptions | None = None, work_dir: str | None = None) -> DataFrame:
    """The whole season job; its load summary (raises unless it succeeded).
    ``options`` may leave injuries out."""
    out = season_etl_run(spark, feed_dir, season, ts, options, work_dir)
    if out.summary is None:
        raise RuntimeError(f"season job ended with outcome {out.outcome!r}")
    return out.summary


# --------------------------------------------------------------------------
# Reference SQL (DuckDB, over the feed tables) for one season's load
# --------------------------------------------------------------------------


def _season_inputs_sql(season: int) -> str:
    """CTEs of one season's staged rows: sp (staged players), w (winning
    versions), sg (staged player games), si (typed injury lines), plus rs,
    ps and ir (the season's roster, play and injury rows)."""
    from boxscore.plans.rollups import PLAYER_GAME_ROWS_SQL
    from boxscore.plans.staging import CONFORM_PLAYERS_SQL, ENFORCE_SPEC_LENIENT_SQL, _num_sql

    pg_rows = PLAYER_GAME_ROWS_SQL.strip().replace("WITH c AS", "c AS", 1).replace("FROM plays", "FROM ps")
    load_season = f"coalesce(CAST(trunc({_num_sql('season')}) AS INTEGER), {season})"
    return f"""
WITH rs AS (SELECT * FROM rosters WHERE season = {season}),
ps AS (SELECT * FROM plays WHERE season = {season}),
ir AS (SELECT * FROM injury_reports WHERE {load_season} = {season}),
sp AS ({CONFORM_PLAYERS_SQL.replace("FROM rosters", "FROM rs")}),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY src_seq DESC) AS _r
                     FROM sp) WHERE _r = 1),
{pg_rows},
sg AS (SELECT game_id, player_id FROM pg),
si AS ({ENFORCE_SPEC_LENIENT_SQL.replace("FROM injury_reports", "FROM ir")}),
new_inj AS (SELECT DISTINCT * FROM si i WHERE NOT EXISTS (SELECT 1 FROM prior_injuries p
  WHERE p.player_id IS NOT DISTINCT FROM i.player_id AND p.season IS NOT DISTINCT FROM i.season
    AND p.week IS NOT DISTINCT FROM i.week AND p.injury_type IS NOT DISTINCT FROM i.injury_type
    AND p.status IS NOT DISTINCT FROM i.status))
"""


def _season_load_sql(season: int, rerun: bool = False, resumed: bool = False) -> str:
    """Summary rows of a season load on the earlier-load state: after one
    run, after a rerun on unchanged input, or after a run that stopped
    behind the player upsert and was then run again."""
    players_new = "(SELECT count(*) FROM w WHERE player_id NOT IN (SELECT player_id FROM prior_players))"
    players_all = "(SELECT count(*) FROM w)"
    games_new = ("(SELECT count(*) FROM sg WHERE NOT EXISTS (SELECT 1 FROM prior_player_games f "
                 "WHERE f.game_id = sg.game_id AND f.player_id = sg.player_id))")
    games_all = "(SELECT count(*) FROM sg)"
    inj_new = "(SELECT count(*) FROM new_inj)"
    dim_ins = "0" if (rerun or resumed) else players_new
    dim_upd = players_all if (rerun or resumed) else f"{players_all} - {players_new}"
    fact_ins = "0" if rerun else games_new
    fact_upd = games_all if rerun else f"{games_all} - {games_new}"
    inj_ins = "0" if rerun else inj_new
    state_new = "(SELECT CASE WHEN count(*) = 0 THEN 1 ELSE 0 END FROM prior_run_state WHERE pipeline_name = 'pbp_load')"
    state_ins = "0" if rerun else state_new
    return _season_inputs_sql(season) + f"""
SELECT 'dim_player' AS table_name, CAST((SELECT count(*) FROM prior_players) + {players_new} AS BIGINT) AS rows_after,
  CAST({dim_ins} AS BIGINT) AS inserted, CAST({dim_upd} AS BIGINT) AS updated
UNION ALL SELECT 'fact_player_game', CAST((SELECT count(*) FROM prior_player_games) + {games_new} AS BIGINT),
  CAST({fact_ins} AS BIGINT), CAST({fact_upd} AS BIGINT)
UNION ALL SELECT 'fact_player_injury', CAST((SELECT count(*) FROM prior_injuries) + {inj_new} AS BIGINT),
  CAST({inj_ins} AS BIGINT), CAST(0 AS BIGINT)
UNION ALL SELECT 'meta_run_state', CAST((SELECT count(*) FROM prior_run_state) + {state_new} AS BIGINT),
  CAST({state_ins} AS BIGINT), CAST(1 - {state_ins} AS BIGINT)
"""


RUN_LOAD_SQL = _season_load_sql(2024)
RERUN_SEASON_LOAD_SQL = _season_load_sql(2024, rerun=True)
RESUME_LOAD_AFTER_STOP_SQL = _season_load_sql(2024, resumed=True)
SEASON_ETL_SQL = _season_load_sql(2025)

STAGE_TABLES_SQL = _season_inputs_sql(2024) + """
SELECT 'stg_injuries' AS table_name, CAST((SELECT count(*) FROM si) AS BIGINT) AS rows
UNION ALL SELECT 'stg_player_game', CAST((SELECT count(*) FROM sg) AS BIGINT)
UNION ALL SELECT 'stg_players', CAST((SELECT count(*) FROM sp) AS BIGINT)
"""

RUN_TRANSFORM_SQL = _season_inputs_sql(2024) + """,
n AS (SELECT (SELECT count(*) FROM (SELECT DISTINCT player_id, first_name, last_name, position, birth_date
                                   FROM rs)) AS players,
             (SELECT count(*) FROM pg) AS player_game, (SELECT count(*) FROM ir) AS injuries)
SELECT 'players' AS branch, CASE WHEN players > 0 THEN 'ok' ELSE 'skipped' END AS status,
  CAST(players AS BIGINT) AS rows FROM n
UNION ALL SELECT 'player_game', CASE WHEN player_game > 0 THEN 'ok' ELSE 'skipped' END, CAST(player_game AS BIGINT) FROM n
UNION ALL SELECT 'injuries', CASE WHEN injuries > 0 THEN 'ok' ELSE 'skipped' END, CAST(injuries AS BIGINT) FROM n
"""


def _backfill_sql(first: int = 2019, last: int = 2025) -> str:
    """Summary of loading every season from ``first`` to ``last`` in order.

    A season is loaded when it has roster lines and credited plays.  Player
    keys and player-game keys are counted as inserted the first time any
    loaded season stages them; injury lines whose season text is not a
    number belong to every loaded season's input, so they are inserted
    once."""
    from boxscore.plans.rollups import PLAYER_GAME_ROWS_SQL
    from boxscore.plans.staging import ENFORCE_SPEC_LENIENT_SQL, _num_sql

    pg_rows = PLAYER_GAME_ROWS_SQL.strip().replace("WITH c AS", "c AS", 1)
    num = f"CAST(trunc({_num_sql('season')}) AS INTEGER)"
    return f"""
WITH {pg_rows},
l AS (SELECT DISTINCT r.season FROM rosters r JOIN (SELECT DISTINCT season FROM roles) g ON r.season = g.season
      WHERE r.season BETWEEN {first} AND {last}),
v AS (SELECT season, player_id, first_name, last_name, position, birth_date, min(src_seq) AS src_seq
      FROM rosters WHERE season IN (SELECT season FROM l) AND player_id IS NOT NULL
      GROUP BY season, player_id, first_name, last_name, position, birth_date),
w AS (SELECT season, player_id FROM (SELECT *, row_number() OVER (PARTITION BY season, player_id
        ORDER BY src_seq DESC) AS _r FROM v) WHERE _r = 1),
sg AS (SELECT DISTINCT season, game_id, player_id FROM roles WHERE season IN (SELECT season FROM l)),
ir AS (SELECT * FROM injury_reports
       WHERE {num} IN (SELECT season FROM l) OR ({num} IS NULL AND EXISTS (SELECT 1 FROM l))),
si AS ({ENFORCE_SPEC_LENIENT_SQL.replace("FROM injury_reports", "FROM ir")}),
new_inj AS (SELECT DISTINCT * FROM si i WHERE NOT EXISTS (SELECT 1 FROM prior_injuries p
  WHERE p.player_id IS NOT DISTINCT FROM i.player_id AND p.season IS NOT DISTINCT FROM i.season
    AND p.week IS NOT DISTINCT FROM i.week AND p.injury_type IS NOT DISTINCT FROM i.injury_type
    AND p.status IS NOT DISTINCT FROM i.status)),
np AS (SELECT count(DISTINCT player_id) AS n FROM w WHERE player_id NOT IN (SELECT player_id FROM prior_players)),
ng AS (SELECT count(*) AS n FROM (SELECT DISTINCT game_id, player_id FROM sg) s
       WHERE NOT EXISTS (SELECT 1 FROM prior_player_games f WHERE f.game_id = s.game_id AND f.player_id = s.player_id))
SELECT 'dim_player' AS table_name, CAST((SELECT count(*) FROM prior_players) + (SELECT n FROM np) AS BIGINT) AS rows_after,
  CAST((SELECT n FROM np) AS BIGINT) AS inserted, CAST((SELECT count(*) FROM w) - (SELECT n FROM np) AS BIGINT) AS updated
UNION ALL SELECT 'fact_player_game', CAST((SELECT count(*) FROM prior_player_games) + (SELECT n FROM ng) AS BIGINT),
  CAST((SELECT n FROM ng) AS BIGINT), CAST((SELECT count(*) FROM sg) - (SELECT n FROM ng) AS BIGINT)
UNION ALL SELECT 'fact_player_injury', CAST((SELECT count(*) FROM prior_injuries) + (SELECT count(*) FROM new_inj) AS BIGINT),
  CAST((SELECT count(*) FROM new_inj) AS BIGINT), CAST(0 AS BIGINT)
UNION ALL SELECT 'meta_run_state', CAST((SELECT count(*) FROM prior_run_state) AS BIGINT), CAST(0 AS BIGINT),
  CAST((SELECT count(*) FROM l) AS BIGINT)
"""


BACKFILL_SEASONS_SQL = _backfill_sql()
