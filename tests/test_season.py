"""The season job end to end on the small tables: landing replaces only the
listed seasons, the transform isolates branches, loads are idempotent and a
stopped load converges on rerun."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from boxscore.plans import season
from boxscore.sources import feeds

T1 = dt.datetime(2025, 1, 1, 10, 0, tzinfo=dt.timezone.utc)
T2 = dt.datetime(2025, 1, 2, 10, 0, tzinfo=dt.timezone.utc)


def _summary(df):
    return {r["table_name"]: (r["rows_after"], r["inserted"], r["updated"]) for r in df.collect()}


def test_landing_replaces_only_listed_seasons(spark, tiny, work_dir):
    out = os.path.join(work_dir, "plays")
    first = feeds.ingest_plays(spark, tiny, out, range(2019, 2026))
    before = first.where(F.col("season") != 2024).count()
    season_rows = first.where(F.col("season") == 2024).count()
    again = feeds.ingest_plays(spark, tiny, out, [2024])
    assert again.count() == season_rows
    landed = spark.read.parquet(out)
    assert landed.where(F.col("season") != 2024).count() == before
    assert dict(landed.dtypes)["epa"] == "float"


def test_missing_required_season_fails(spark, tiny, work_dir):
    out = os.path.join(work_dir, "plays")
    feeds.ingest_plays(spark, tiny, out, [2024])
    with pytest.raises(feeds.MissingInputError):
        feeds.season_scan(spark, out, 2018, True)
    skipped = feeds.season_scan(spark, out, 2018, False)
    assert skipped.count() == 0 and "game_id" in skipped.columns


def test_transform_statuses(spark, tiny, work_dir):
    ok = {r["branch"]: r["status"] for r in season.run_transform_job(spark, tiny, 2024, work_dir).collect()}
    assert ok == {"players": "ok", "player_game": "ok", "injuries": "ok"}
    none = {r["branch"]: r["status"] for r in season.run_transform_job(spark, tiny, 2018, work_dir).collect()}
    assert none["players"] == "skipped" and none["player_game"] == "skipped"


def test_rerun_is_idempotent(spark, tiny, work_dir):
    run = season.SeasonRun(spark, tiny, work_dir)
    run.transform(2024)
    wh = run.warehouse
    first = run.load(2024, T1, None, wh)
    dim1 = wh.read("dim_player").drop("updated_at").collect()
    fact1 = wh.read("fact_player_game").drop("updated_at").collect()
    second = run.load(2024, T2, None, wh)
    assert second.summary["dim_player"]["inserted"] == 0
    assert second.summary["fact_player_game"]["inserted"] == 0
    assert second.summary["fact_player_game"]["updated"] == first.staged["stg_player_game"]
    assert second.summary["fact_player_injury"]["inserted"] == 0
    assert sorted(wh.read("dim_player").drop("updated_at").collect()) == sorted(dim1)
    assert sorted(wh.read("fact_player_game").drop("updated_at").collect()) == sorted(fact1)
    state = wh.read("meta_run_state").where(F.col("pipeline_name") == "pbp_load").first()
    assert state["last_run_at"] == dt.datetime(2025, 1, 2, 10, 0)


def test_stopped_load_converges(spark, tiny, work_dir, tmp_path):
    run = season.SeasonRun(spark, tiny, work_dir)
    run.transform(2024)
    wh = run.warehouse
    with pytest.raises(season.LoadStopped):
        run.load(2024, T1, season.LoadOptions(stop_after="upsert_players"), wh)
    resumed = run.load(2024, T2, None, wh)
    clean = season.SeasonRun(spark, tiny, str(tmp_path / "clean"))
    clean.transform(2024)
    once = clean.load(2024, T2, None, clean.warehouse)
    assert resumed.summary["dim_player"]["inserted"] == 0
    for t in ("fact_player_game", "fact_player_injury", "meta_run_state"):
        assert resumed.summary[t] == once.summary[t]
    a = wh.read("fact_player_game").collect()
    b = clean.warehouse.read("fact_player_game").collect()
    assert sorted(a) == sorted(b)
    keys = wh.read("fact_player_game").groupBy("game_id", "player_id").count().where("count > 1")
    assert keys.count() == 0


def test_season_job_outcomes(spark, tiny, work_dir, tmp_path):
    ok = season.season_etl_run(spark, tiny, 2024, T1, work_dir=work_dir)
    assert ok.outcome == "success" and ok.exit_status == 0
    assert set(_summary(ok.summary)) == set(season.SUMMARY_TABLES)
    missing = season.season_etl_run(spark, tiny, 2018, T1, work_dir=str(tmp_path / "m"))
    assert missing.outcome == "missing input" and missing.exit_status == 2


def test_backfill_runs_every_season(spark, tiny, work_dir):
    out = _summary(season.backfill_seasons(spark, tiny, start=T1, work_dir=work_dir))
    with_plays = spark.read.parquet(f"{tiny}/plays.parquet").select("season").distinct().count()
    assert out["meta_run_state"][2] == with_plays
    keys = season.SeasonRun(spark, tiny, work_dir).warehouse.read("fact_player_game")
    assert keys.groupBy("game_id", "player_id").count().where("count > 1").count() == 0


def test_season_load_rewrites_only_its_partition(spark, tiny, work_dir):
    run = season.SeasonRun(spark, tiny, work_dir)
    wh = run.warehouse
    run.transform(2024)
    run.load(2024, T1, None, wh)
    before = {p: v for p, (_, v) in wh._latest_partition_paths("fact_player_game").items()}
    run.transform(2022)
    run.load(2022, T2, None, wh)
    after = {p: v for p, (_, v) in wh._latest_partition_paths("fact_player_game").items()}
    assert after["2024"] == before["2024"]
    assert after["2022"] == before.get("2022", 0) + 1
    keys = wh.read("fact_player_game").groupBy("game_id", "player_id").count().where("count > 1")
    assert keys.count() == 0


class _Inputs(season.SeasonInputs):
    """Season inputs where each feed can be replaced by a made-up frame."""

    def __init__(self, base: season.SeasonInputs, **overrides):
        self.base, self.overrides = base, overrides

    def rosters(self, s):
        return self.overrides.get("rosters", self.base.rosters)(s)

    def plays(self, s):
        return self.overrides.get("plays", self.base.plays)(s)

    def injuries(self, s):
        return self.overrides.get("injuries", self.base.injuries)(s)


def test_failed_branch_does_not_stop_the_others(spark, tiny, work_dir):
    base = season.FeedSeasonInputs(spark, tiny)
    no_player_id = _Inputs(base, injuries=lambda s: base.injuries(s).drop("player_id"))
    out = {r["branch"]: (r["status"], r["rows"]) for r in
           season.run_transform(spark, no_player_id, work_dir + "/t", 2024).collect()}
    assert out["injuries"] == ("failed", 0)
    assert out["players"][0] == "ok" and out["player_game"][0] == "ok"


def test_absent_status_column_loads_as_null(spark, tiny, work_dir):
    base = season.FeedSeasonInputs(spark, tiny)
    no_status = _Inputs(base, injuries=lambda s: base.injuries(s).drop("status"))
    season.run_transform(spark, no_status, work_dir + "/t", 2024)
    inj = season.read_transformed(spark, work_dir + "/t", "injuries", 2024, True)
    assert "status" in inj.columns and inj.where("status IS NOT NULL").count() == 0


def test_strict_violation_leaves_warehouse_intact(spark, tiny, work_dir):
    base = season.FeedSeasonInputs(spark, tiny)
    # A made-up overlong player id on every roster line.
    long_ids = _Inputs(base, rosters=lambda s: base.rosters(s).withColumn("player_id", F.lit("X" * 25)))
    season.run_transform(spark, long_ids, work_dir + "/t", 2024)
    wh = season.open_warehouse(spark, work_dir + "/wh", tiny)
    with pytest.raises(season.WarehouseWriteError):
        season.run_load(spark, work_dir + "/t", wh, 2024, T1)
    assert not wh.exists("dim_player") and not wh.exists("fact_player_game")


def test_missing_player_input_fails_before_writing(spark, tiny, work_dir):
    wh = season.open_warehouse(spark, work_dir + "/wh", tiny)
    with pytest.raises(feeds.MissingInputError):
        season.run_load(spark, work_dir + "/nothing", wh, 2024, T1)
    assert not any(wh.exists(t) for t in ("stg_players", "dim_player", "fact_player_game"))


def test_skip_injuries_leaves_injury_fact_unchanged(spark, tiny, work_dir):
    run = season.SeasonRun(spark, tiny, work_dir)
    run.transform(2024)
    before = run.warehouse.read("fact_player_injury").count()
    res = run.load(2024, T1, season.LoadOptions(skip_injuries=True))
    assert res.summary["fact_player_injury"] == {"rows_after": before, "inserted": 0, "updated": 0}


def test_append_mode_repeats_lines_on_rerun(spark, tiny, work_dir):
    run = season.SeasonRun(spark, tiny, work_dir)
    run.transform(2024)
    opts = season.LoadOptions(injury_mode="append")
    first = run.load(2024, T1, opts)
    second = run.load(2024, T2, opts)
    staged = first.staged["stg_injuries"]
    assert first.summary["fact_player_injury"]["inserted"] == staged
    assert second.summary["fact_player_injury"]["inserted"] == staged
    assert second.summary["fact_player_injury"]["rows_after"] == \
        first.summary["fact_player_injury"]["rows_after"] + staged


def test_command_line_exit_status(spark, tiny, tmp_path):
    from boxscore.__main__ import main

    assert main(["--feeds", tiny, "--season", "2024", "--work", str(tmp_path / "ok")]) == 0
    assert main(["--feeds", tiny, "--season", "2018", "--work", str(tmp_path / "none")]) == 2


def test_load_ignores_output_left_by_an_older_run(spark, tiny, work_dir):
    base = season.FeedSeasonInputs(spark, tiny)
    out = work_dir + "/t"
    season.run_transform(spark, base, out, 2024)
    no_rosters = _Inputs(base, rosters=lambda s: base.rosters(s).where("false"))
    statuses = season.statuses_of(season.run_transform(spark, no_rosters, out, 2024))
    assert statuses["players"] == "skipped"
    wh = season.open_warehouse(spark, work_dir + "/wh", tiny)
    with pytest.raises(feeds.MissingInputError):
        season.run_load(spark, out, wh, 2024, T1, statuses=statuses)
    assert not wh.exists("dim_player")


def test_run_state_records_the_seasons_last_game_date(spark, tiny, work_dir):
    from boxscore.operators import stats
    from boxscore.sources.tables import FeedTables

    run = season.SeasonRun(spark, tiny, work_dir)
    run.transform(2024)
    run.load(2024, T1)
    t = FeedTables(spark, tiny)
    expected = stats.last_game_date(stats.attach_game_dates(
        stats.player_game_stats(t.plays().where("season = 2024")), t.schedules())).first()[0]
    state = run.warehouse.read("meta_run_state").where("pipeline_name = 'pbp_load'").first()
    assert expected is not None and state["last_game_date"] == expected
    assert state["notes"] == t.prior("meta_run_state").where("pipeline_name = 'pbp_load'").first()["notes"]


def test_season_job_reports_write_error(spark, tiny, tmp_path):
    from boxscore.sources.tables import FeedTables

    feeds_dir = tmp_path / "feeds"
    t = FeedTables(spark, tiny)
    for name in ("plays", "schedules", "injury_reports", "teams"):
        t.feed(name).write.parquet(str(feeds_dir / f"{name}.parquet"))
    for name, prior in (("dim_player", "prior_players"), ("fact_player_game", "prior_player_games"),
                        ("fact_player_injury", "prior_injuries"), ("meta_run_state", "prior_run_state")):
        t.prior(name).write.parquet(str(feeds_dir / f"{prior}.parquet"))
    # Made-up overlong player ids on every roster line: staging must refuse them.
    t.rosters().withColumn("player_id", F.lit("Q" * 30)).write.parquet(str(feeds_dir / "rosters.parquet"))
    out = season.season_etl_run(spark, str(feeds_dir), 2024, T1, work_dir=str(tmp_path / "work"))
    assert out.outcome == "write error" and out.exit_status == 3
    wh = season.open_warehouse(spark, str(tmp_path / "work" / "warehouse"), str(feeds_dir))
    assert not wh.exists("dim_player") and not wh.exists("meta_run_state")
