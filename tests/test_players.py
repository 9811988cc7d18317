"""Player documents and history, mended injuries and team ratings, on rows
worked out by hand."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

import pytest

from boxscore.plans import audits, players, previews, upkeep
from boxscore.plans.season import open_warehouse
from tests.feeds_by_hand import DAY, GAME, a_pass, write_feeds
from tests.test_upkeep import by_key, roster, stored_game


def stored_player(player: str, **more) -> dict:
    return {"player_id": player, "first_name": "", "last_name": "", "full_name": "F", "position": "QB", "active": 1} | more


def injury(player: str, day: int = 1, **more) -> dict:
    return {"player_id": player, "season": 2024, "week": 1, "status": "Out", "created_at": DAY + dt.timedelta(day)} | more


def test_player_history(spark, tmp_path):
    lines = [
        roster("p", "A", "B", 9, season=2019, team="AAA"), roster("p", "A", "B", 1, season=2020, team="BBB", position=None),
        roster("p", "A", "B", 5, season=2020, team="AAA", position=None),  # the season's last line counts
        roster("p", "A", "B", 2, season=2022, team="BBB"), roster("p", "A", "B", 3, season=2023, team="AAA", position="WR"),
        roster("q", "A", "B", 4, season=2021, position=None), roster("q", "A", "B", 6, season=2022), roster(None, "A", "B", 7)]
    feeds = write_feeds(spark, str(tmp_path / "feeds"), rosters=lines)
    assert sorted(map(tuple, players.player_history(spark, feeds).collect())) == [
        ("p", 2019, 2021, "AAA", "QB"), ("p", 2022, 2022, "BBB", "QB"), ("p", 2023, None, "AAA", "WR"),
        ("q", 2021, 2021, "AAA", None), ("q", 2022, None, "AAA", "QB")]


def test_repaired_injuries_and_removed_ones_are_all_there_were(spark, tmp_path):
    rows = [injury("p", 3), injury("p", 1), injury("p", 1), injury("p", 2, status="out"), injury("q", injury_type=None),
            injury("nan"), injury("nan"), injury("None", 2), injury("none"), injury("NaN ")]
    feeds, work = write_feeds(spark, str(tmp_path / "feeds"), prior_injuries=rows), str(tmp_path / "work")
    mended = upkeep.repair_injury_history(spark, feeds, work_dir=work)
    assert mended.where("player_id = 'p' AND status = 'Out'").count() == 1 and mended.count() == 5
    wh = open_warehouse(spark, os.path.join(work, "warehouse"))
    removed = wh.read("removed_injuries")
    assert Counter(r.reason for r in removed.collect()) == {"no_player": 3, "repeat": 2}
    stored = open_warehouse(spark, str(tmp_path / "none"), feeds).read("fact_player_injury")
    together = mended.unionByName(removed.drop("reason"))
    assert together.exceptAll(stored).count() == stored.exceptAll(together).count() == 0
    again = upkeep.repair_injury_history(spark, feeds, work_dir=work)
    assert again.exceptAll(mended).count() == 0 and again.count() == 5 and wh.read("removed_injuries").count() == 0


def test_complete_players(spark, tmp_path):
    lines = [roster("p", "A", "B", 9, season=2022, height=75, weight=220, team="BBB"), roster("p", "A", "B", 1, season=2023, height=None, weight=200, team="CCC"),
             roster("p", "A", "B", 2, season=2023, team="OLD"), roster("new", "A", "B", 3, team="OLD")]
    feeds = write_feeds(spark, str(tmp_path / "feeds"), rosters=lines,
                        prior_players=[stored_player("p", height_cm=1, weight_kg=1, current_team_id=1), stored_player("q", height_cm=180)])
    found = by_key(upkeep.complete_players(spark, feeds), "player_id")
    assert {k[0]: tuple(r)[1:] for k, r in found.items()} == {"p": (191, 91, 3), "q": (180, None, None), "new": (None, None, None)}


def test_reconcile_games(spark, tmp_path):
    passes = [a_pass("p1", 5.0), a_pass("p1", 5.0), a_pass("p2", 5.0, play_id=2), a_pass("p1", 5.0, game_id=None)]
    feeds = write_feeds(spark, str(tmp_path / "feeds"), plays=passes,
                        schedules=[GAME | {"game_id": "g1", "game_status": "live"}, GAME | {"game_id": "g1", "updated_at": DAY + dt.timedelta(1)}, GAME | {"game_id": "g2"}],
                        prior_player_games=[stored_game("g1", "p1"), stored_game("g1", "p9"), stored_game("g3", "p1")])
    assert sorted(map(tuple, audits.reconcile_games(spark, feeds).collect())) == [
        ("g1", "final", 2, 2, 2, 1, 1), ("g2", "final", 0, 0, 0, 0, 0), ("g3", None, 0, 0, 1, 0, 1)]


def test_player_profiles(spark, tmp_path):
    reports = [{"player_id": "p", "season": "2024", "week": "2", "status": "Out"}] * 2 + [{"player_id": "nan", "season": "2024", "week": "2"}]
    feeds = write_feeds(spark, str(tmp_path / "feeds"), plays=[a_pass("p", 5.0), a_pass("p", 7.0, game_id="g0", season=2023), a_pass("stranger", 7.0)],
                        injury_reports=reports, prior_players=[stored_player("p"), stored_player("q", full_name=None)],
                        prior_injuries=[injury("p"), injury("p", week=None), injury("p", 2, week=None), injury("p", season=None), injury("p", status=None)])
    work = str(tmp_path / "work")
    found = by_key(players.player_profiles(spark, feeds, work_dir=work), "player_id")
    assert set(found) == {("p",), ("q",)} and tuple(found["q",])[1:] == (None, "QB", [], [])
    assert [tuple(x) for x in found["p",].seasons] == [(2023, 1, 7, 0, 0, 0), (2024, 1, 5, 0, 0, 0)]
    assert [tuple(x) for x in found["p",].injuries] == [(2024, 1, None, "Out"), (2024, 1, None, None), (2024, 2, None, "Out"), (2024, None, None, "Out"), (None, 1, None, "Out")]
    folder = os.path.join(work, "player_profiles")
    documents = [json.loads(x) for name in os.listdir(folder) if name.endswith(".json") for x in open(os.path.join(folder, name))]
    assert {d["player_id"] for d in documents} == {"p", "q"}


def game(name: str, home: str, away: str, score: int, other: int, **more) -> dict:
    return GAME | {"game_id": name, "home_team": home, "away_team": away, "home_score": score, "away_score": other} | more


def test_team_ratings(spark, tmp_path):
    feeds = write_feeds(spark, str(tmp_path / "feeds"), schedules=[
        game("1", "A", "B", 10, 0), game("2", "B", "C", 10, 4), game("3", "X", "Y", 3, 1), game("4", "Y", "X", 3, 1),
        game("5", "A", "A", 50, 0), game("6", "A", "C", 50, None), game("7", "A", "C", 50, 0, game_status="live"), game("8", "A", "C", 7, 7, season=2023)])
    found = by_key(previews.team_ratings(spark, feeds), "season", "team")
    ratings = {k: r.rating for k, r in found.items()}
    assert ratings == pytest.approx({(2024, "A"): 26 / 3, (2024, "B"): -4 / 3, (2024, "C"): -22 / 3, (2024, "X"): 0, (2024, "Y"): 0,
                                     (2023, "A"): 0, (2023, "C"): 0}, abs=1e-6)
    assert (found[2024, "B"].games, found[2024, "B"].margin_avg) == (2, -2)
    assert all(r.rating == pytest.approx(r.margin_avg + r.opponents_avg) for r in found.values())
    assert found[2024, "B"].opponents_avg == pytest.approx((26 / 3 - 22 / 3) / 2)
