"""Rebuilding, refreshing, completing and checking a warehouse, and what is
known before a game, on rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import logging

import pytest

from boxscore.plans import audits, previews, season, upkeep
from boxscore.plans.season import open_warehouse
from boxscore.schemas import WAREHOUSE
from boxscore.sources.feeds import MissingInputError
from tests.feeds_by_hand import DAY, GAME, PLAY, a_pass, write_feeds

T = dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc)
MEASURES = {c: 0 for c in ("snaps", "pass_attempts", "pass_completions", "pass_yards", "pass_tds", "interception", "rush_attempts", "rush_yards", "rush_tds",
                           "receptions", "rec_yards", "rec_tds", "total_tds", "fumbles")}


def stored_game(game: str, player: str, **more) -> dict:
    return {"game_id": game, "player_id": player, **MEASURES, "created_at": DAY, "updated_at": DAY} | more


def run_state(last_run: dt.datetime, name: str = "pbp_load") -> dict:
    return {"pipeline_name": name, "last_run_at": last_run, "last_game_date": dt.date(2024, 9, 1), "created_at": DAY, "updated_at": DAY}


def by_key(df, *key):
    return {tuple(r[k] for k in key): r for r in df.collect()}


def roster(player: str | None, first: str | None, last: str | None, seq: int, **more) -> dict:
    return {"src_seq": seq, "season": 2024, "team": "AAA", "player_id": player, "first_name": first, "last_name": last, "position": "QB", "status": "ACT"} | more


def test_rebuild_leaves_nothing_old_and_repeats(spark, tmp_path):
    feeds = write_feeds(
        spark, str(tmp_path / "feeds"), plays=[a_pass("p1", 10.0)], schedules=[GAME | {"game_id": "g1"}], rosters=[roster("p1", "A", "B", 1)],
        injury_reports=[{"player_id": "p1", "season": "2024", "week": "1", "status": "Out"}] * 2,
        prior_players=[{"player_id": "old", "first_name": "", "last_name": "", "full_name": "", "position": "UNK", "active": 1}],
        prior_player_games=[stored_game("old", "old")], prior_injuries=[{"player_id": "old"}], prior_run_state=[run_state(DAY, "other")])
    work = str(tmp_path / "work")
    first = dict(upkeep.rebuild_warehouse(spark, feeds, T, work).collect())
    assert first == {"dim_date": 1, "dim_team": 3, "dim_game": 1, "fact_team_game": 2, "stg_players": 1, "stg_player_game": 1, "stg_injuries": 2,
                     "dim_player": 1, "fact_player_game": 1, "fact_player_injury": 1, "meta_run_state": 1}
    wh = open_warehouse(spark, f"{work}/warehouse", feeds)
    wh.write("left_over", spark.range(3))
    tables = {name: wh.read(name).drop("created_at", "updated_at", "last_run_at").collect() for name in WAREHOUSE}
    assert tables["meta_run_state"][0].last_game_date == dt.date(2024, 9, 8) and [r.player_id for r in tables["dim_player"]] == ["p1"]
    assert dict(upkeep.rebuild_warehouse(spark, feeds, T + dt.timedelta(days=1), work).collect()) == first
    assert {name: wh.read(name).drop("created_at", "updated_at", "last_run_at").collect() for name in WAREHOUSE} == tables
    assert all(wh.read(name).schema == spec.schema for name, spec in WAREHOUSE.items()) and wh.read("left_over").count() == 0


def test_rebuild_from_empty_feeds(spark, tmp_path):
    feeds = write_feeds(spark, str(tmp_path / "feeds"), prior_player_games=[stored_game("old", "old")])
    rows = dict(upkeep.rebuild_warehouse(spark, feeds, T, str(tmp_path / "work")).collect())
    assert len(rows) == 11 and {k: n for k, n in rows.items() if n} == {"dim_team": 3, "meta_run_state": 1}


def test_a_rebuild_that_fails_records_no_run(spark, tmp_path):
    feeds = write_feeds(spark, str(tmp_path / "feeds"), plays=[a_pass("p1", 1.0), a_pass("p" * 21, 1.0)], prior_run_state=[run_state(DAY)])
    with pytest.raises(Exception, match="longer than"):
        upkeep.rebuild_warehouse(spark, feeds, T, str(tmp_path / "work"))
    assert open_warehouse(spark, str(tmp_path / "work" / "warehouse"), feeds).read("meta_run_state").count() == 0


def test_only_games_with_new_plays_are_refreshed(spark, tmp_path):
    late = dt.datetime(2024, 9, 20)
    feeds = write_feeds(
        spark, str(tmp_path / "feeds"),
        plays=[a_pass("p1", 10.0), a_pass("p1", 5.0, ingested_at=late), a_pass("p2", 7.0),
               a_pass("p1", 99.0, game_id="g2"), a_pass("p1", 3.0, game_id="g3", ingested_at=dt.datetime(2024, 9, 10)), a_pass("p1", 3.0, game_id=None, ingested_at=late)],
        prior_player_games=[stored_game("g1", "p1", pass_yards=1, snaps=40), stored_game("g2", "p1", pass_yards=2), stored_game("g1", "p9", pass_yards=4)],
        prior_run_state=[run_state(dt.datetime(2024, 9, 10))])
    work = str(tmp_path / "work")
    rows = by_key(upkeep.refresh_changed_games(spark, feeds, T, work), "game_id", "player_id")
    assert {k: (r.pass_yards, r.action) for k, r in rows.items()} == {("g1", "p1"): (15, "updated"), ("g1", "p2"): (7, "inserted")}
    wh = open_warehouse(spark, f"{work}/warehouse", feeds)
    fact = by_key(wh.read("fact_player_game"), "game_id", "player_id")
    assert {k: r.pass_yards for k, r in fact.items()} == {("g1", "p1"): 15, ("g1", "p2"): 7, ("g2", "p1"): 2, ("g1", "p9"): 4}
    assert fact["g1", "p1"].snaps == 40 and fact["g2", "p1"].updated_at == fact["g1", "p9"].updated_at != fact["g1", "p1"].updated_at
    state = wh.read("meta_run_state").first()
    assert state.last_run_at == T.replace(tzinfo=None) and state.last_game_date == dt.date(2024, 9, 8)
    # The recorded run is the next one's start: nothing is due any more.
    assert upkeep.refresh_changed_games(spark, feeds, T + dt.timedelta(days=1), work).count() == 0
    assert by_key(wh.read("fact_player_game"), "game_id", "player_id") == fact
    assert wh.read("meta_run_state").first().last_game_date == dt.date(2024, 9, 8)


def test_without_a_recorded_run_every_game_is_due(spark, tmp_path):
    feeds = write_feeds(spark, str(tmp_path / "feeds"), plays=[a_pass("p1", 10.0), a_pass("p1", 5.0, game_id="g2")], prior_run_state=[run_state(T.replace(tzinfo=None), "other")])
    assert upkeep.refresh_changed_games(spark, feeds, T, str(tmp_path / "work")).count() == 2


def test_form_looks_only_at_earlier_games(spark, tmp_path):
    def feeds(name: str, last_yards: float) -> str:
        days = [f"g{i}" for i in range(7)]
        games = [GAME | {"game_id": g, "gameday": dt.date(2024, 9, 1 + min(i, 5))} for i, g in enumerate(days)]  # g5 and g6 on one day
        plays = [a_pass("p1", 10.0 * i, game_id=g) for i, g in enumerate(days[:6])] + [a_pass("p1", last_yards, game_id="g6"), a_pass("p1", 1.0, game_id="unlisted")]
        return write_feeds(spark, str(tmp_path / name), plays=plays, schedules=games)

    form = {r.game_id: (r.games, r.pass_yards_avg) for r in previews.player_form(spark, feeds("a", 60.0)).collect()}
    assert form == {"g0": (0, None), "g1": (1, 0.0), "g2": (2, 5.0), "g3": (3, 10.0), "g4": (4, 15.0), "g5": (5, 20.0), "g6": (5, 30.0)}
    assert {r.game_id: (r.games, r.pass_yards_avg) for r in previews.player_form(spark, feeds("b", 999.0)).collect()} == form


def test_previews_count_strictly_earlier_days(spark, tmp_path):
    day = dt.date(2024, 9, 8)
    games = [
        GAME | {"game_id": "g1", "home_score": 99}, GAME | {"game_id": "g1", "updated_at": DAY + dt.timedelta(1)},  # corrected to 20:10
        GAME | {"game_id": "g2", "home_team": "CCC", "away_team": "AAA"},  # same day as g1
        GAME | {"game_id": "g3", "gameday": day + dt.timedelta(7), "week": 2, "home_team": "BBB", "away_team": "AAA", "home_score": None, "away_score": None},
        GAME | {"game_id": "g4", "gameday": day + dt.timedelta(14), "week": 3, "home_score": None, "away_score": None, "game_status": "scheduled"},
        GAME | {"game_id": "g5", "season": 2025, "gameday": day + dt.timedelta(365)}]
    out = {"player_id": "p1", "season": "2024.0", "week": " 3", "team": "AAA", "status": "Out"}
    reports = [out, out, out | {"player_id": "p2"}, out | {"player_id": "p3", "status": "out"}, out | {"player_id": None}, out | {"player_id": "p4", "week": "bye"}]
    rows = by_key(previews.game_preview(spark, write_feeds(spark, str(tmp_path / "f"), schedules=games, injury_reports=reports)), "game_id", "team")
    assert len(rows) == 10 and all(rows[k].games == 0 and rows[k].points_for_avg is None for k in [("g1", "AAA"), ("g2", "AAA"), ("g5", "AAA")])
    row = rows["g4", "AAA"]
    assert (row.opponent, row.games, row.wins, row.losses, row.ties, row.points_for_avg, row.points_against_avg, row.players_out) == ("BBB", 2, 1, 1, 0, 15.0, 15.0, 2)
    assert rows["g4", "BBB"].games == 1 and rows["g4", "BBB"].losses == 1 and rows["g4", "BBB"].players_out == 0


def test_every_absent_column_is_named(spark, tmp_path, caplog):
    feeds = write_feeds(spark, str(tmp_path / "a"), {"plays": ("pass_attempt", "rushing_yards"), "rosters": ("birth_date",)})
    with pytest.raises(MissingInputError, match="rosters.birth_date, plays.pass_attempt, plays.rushing_yards"):
        audits.check_feed_columns(spark, feeds)
    feeds = write_feeds(spark, str(tmp_path / "b"), {"injury_reports": ("status",)}, injury_reports=[{"player_id": None, "week": ""}, {"player_id": "x"}],
                        plays=[PLAY | {"passing_yards": float("nan")}, PLAY, PLAY | {"passing_yards": 1.0}])
    with caplog.at_level(logging.WARNING):
        rows = by_key(audits.check_feed_columns(spark, feeds), "feed", "column_name")
    assert "injury_reports.status" in caplog.text and len(rows) == 23
    status, week, yards = rows["injury_reports", "status"], rows["injury_reports", "week"], rows["plays", "passing_yards"]
    assert (status.required, status.present, status.rows, status.missing) == (False, False, 2, None)
    assert (week.present, week.missing, yards.required, yards.rows, yards.missing) == (True, 1, True, 3, 2)


def test_broken_references_are_counted(spark, tmp_path):
    games = [stored_game("g1", "p1", team_id=1, date_key=20240908), stored_game("gone", "p1", team_id=77), stored_game("gone", "None", opponent_team_id=77)]
    feeds = write_feeds(spark, str(tmp_path / "f"), schedules=[GAME | {"game_id": "g1"}] * 2, prior_player_games=games,
                        prior_players=[{"player_id": "p1", "current_team_id": 5}], prior_injuries=[{"player_id": "nan"}, {"player_id": "nan"}, {"player_id": "p1"}])
    found = {(r.table_name, r.column_name): tuple(r)[3:] for r in audits.audit_references(spark, feeds).collect()}
    assert found == {
        ("fact_player_game", "game_id"): (3, 0, 2, 1), ("fact_player_game", "player_id"): (3, 0, 1, 1), ("fact_player_game", "team_id"): (2, 1, 1, 1),
        ("fact_player_game", "opponent_team_id"): (1, 2, 1, 1), ("fact_player_game", "date_key"): (1, 2, 0, 0),
        ("fact_player_injury", "player_id"): (3, 0, 2, 1), ("dim_player", "current_team_id"): (1, 0, 1, 1)}
    nothing = audits.audit_references(spark, write_feeds(spark, str(tmp_path / "none"))).collect()
    assert len(nothing) == 7 and all(tuple(r)[3:] == (0, 0, 0, 0) for r in nothing)


def test_players_of_injury_lines(spark, tmp_path):
    rosters = [roster("P-1", "Ann", " Lee", 1), roster("p-2", "Bo", "Kim", 2), roster("P-2", "Bo", "Kim", 3), roster("P-3", "Cy", "Fox", 4), roster(None, "Cy", "Fox", 5),
               roster("P-4", None, "Fox", 6)]
    lines = {("p-1 ", "Bo Kim"): ("P-1", "cleaned"), ("P-1", None): ("P-1", "exact"), (" P-2", "Bo Kim"): (None, "none"), ("p-2", None): ("p-2", "exact"),
             (None, "Ann Lee "): ("P-1", "name"), (None, "Bo Kim"): (None, "none"), (None, "Cy Fox"): ("P-3", "name"), (None, "cy Fox"): (None, "none"),
             (None, None): (None, "none"), ("X", "Ann Lee"): (None, "none")}
    feeds = write_feeds(spark, str(tmp_path / "f"), rosters=rosters, injury_reports=[{"player_id": i, "full_name": n} for i, n in lines] * 2)
    rows = audits.resolve_injury_players(spark, feeds).collect()
    assert len(rows) == 20 and {(r.player_id, r.full_name): (r.resolved_id, r.method) for r in rows} == lines


def test_missing_teams_and_dates_are_filled(spark, tmp_path):
    both = a_pass("p1", 5.0, posteam="BBB", rush_attempt=1.0, rusher_player_id="p1")  # two roles, one vote
    feeds = write_feeds(
        spark, str(tmp_path / "f"), schedules=[GAME | {"game_id": "g1"}], plays=[both, a_pass("p1", 1.0), a_pass("p2", 1.0, posteam=None), a_pass("p3", 1.0), a_pass("p4", 1.0, posteam="CCC")],
        prior_player_games=[stored_game("g1", "p3", team_id=2, date_key=1), stored_game("g9", "p3")])
    work = str(tmp_path / "work")
    rows = {(r.game_id, r.player_id): tuple(r)[2:] for r in upkeep.complete_player_games(spark, feeds, T, work).collect()}
    assert rows == {("g1", "p1"): (1, 2, 20240908), ("g1", "p2"): (None, None, 20240908), ("g1", "p3"): (2, 1, 1), ("g1", "p4"): (3, None, 20240908), ("g9", "p3"): (None, None, None)}
    assert by_key(open_warehouse(spark, f"{work}/warehouse", feeds).read("fact_player_game"), "game_id", "player_id")["g1", "p1"].pass_yards == 6


def test_possession_time_of_latest_drives(spark, tmp_path):
    later = DAY + dt.timedelta(1)
    drives = [("g1", 1, "AAA", " 3:07", DAY), ("g1", 2, "AAA", "03:07", DAY), ("g1", 2, "AAA", "--:--", later), ("g1", 3, None, "9:00", DAY), ("g1", 4, "AAA", "1:60", DAY),
              ("g1", 5, "BBB", None, DAY), ("g1", 6, "AAA", "12:40", DAY), ("g1", 6, "AAA", "12:40", DAY), ("g2", 1, "AAA", "5:00", DAY)]
    drives = [dict(zip(("game_id", "drive", "posteam", "time_of_possession", "ingested_at"), x)) for x in drives]
    games = [GAME | {"game_id": "g1"}, GAME | {"game_id": "g2", "game_status": "scheduled"}, GAME | {"game_id": "g3"}]
    feeds = write_feeds(spark, str(tmp_path / "f"), schedules=games, drives=drives)
    rows = {(r.game_id, r.team_id): tuple(r)[2:] for r in upkeep.team_possession_time(spark, feeds, T, str(tmp_path / "work")).collect()}
    assert rows == {("g1", 1): (187 + 760, 4, 2), ("g1", 2): (None, 1, 1), ("g3", 1): (None, 0, 0), ("g3", 2): (None, 0, 0)}


@pytest.mark.parametrize("landed", [False, True])
def test_rosters_without_birth_dates_keep_stored_ones(spark, tmp_path, landed):
    born = dt.date(1999, 1, 2)
    feeds = write_feeds(
        spark, str(tmp_path / "f"), {"rosters": ("birth_date",)}, plays=[a_pass("p1", 10.0)], schedules=[GAME | {"game_id": "g1"}], rosters=[roster("p1", "New", "Name", 1)],
        prior_players=[{"player_id": "p1", "first_name": "Old", "last_name": "Name", "full_name": "Old Name", "position": "QB", "birth_date": born, "active": 1}])
    work = str(tmp_path / "work")
    (season.season_etl if landed else season.run_load_job)(spark, feeds, 2024, T, work_dir=work).collect()
    player = open_warehouse(spark, f"{work}/warehouse", feeds).read("dim_player").first()
    assert (player.first_name, player.birth_date) == ("New", born)


def test_season_job_refuses_plays_without_role_columns(spark, tmp_path):
    feeds = write_feeds(spark, str(tmp_path / "f"), {"plays": ("pass_attempt", "passer_player_id")}, plays=[a_pass("p1", 10.0)], schedules=[GAME | {"game_id": "g1"}],
                        rosters=[roster("p1", "A", "B", 1)], prior_player_games=[stored_game("g1", "p1", pass_yards=3)])
    assert season.season_etl_run(spark, feeds, 2024, T, work_dir=str(tmp_path / "work")).outcome == "missing input"


def test_backfill_without_loadable_seasons_reports_stored_rows(spark, tmp_path):
    feeds = write_feeds(spark, str(tmp_path / "f"), prior_player_games=[stored_game("g1", "p1")])
    rows = {r.table_name: tuple(r)[1:] for r in season.backfill_seasons(spark, feeds, (2023, 2024), T, work_dir=str(tmp_path / "work")).collect()}
    assert rows == {"dim_player": (0, 0, 0), "fact_player_game": (1, 0, 0), "fact_player_injury": (0, 0, 0), "meta_run_state": (0, 0, 0)}
