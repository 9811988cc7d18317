"""Stored tables that take new rows, or are laid out, without more work than that."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from boxscore.plans import lookups, merges
from boxscore.sources.warehouse import Warehouse
from tests.feeds_by_hand import DAY, write_feeds
from tests.test_upkeep import stored_game

LATER = dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc)


def line(player: str, season: str = "2024", **more) -> dict:
    return {"player_id": player, "season": season, "week": "1", "report_status": "Out", "status": "Out"} | more


def files_of(folder: str) -> dict[str, tuple[int, int]]:
    found = [os.path.join(at, f) for at, _, names in os.walk(folder) for f in names if f.endswith(".parquet")]
    return {f: (os.stat(f).st_mtime_ns, os.stat(f).st_size) for f in found}


def test_later_injuries_leave_stored_files_alone(spark, tmp_path):
    work = str(tmp_path / "work")
    old = [{"player_id": "p0", "season": 2023, "week": 1, "status": "Out", "created_at": DAY}]
    first = write_feeds(spark, str(tmp_path / "one"), injury_reports=[line("p1"), line("p2", "2023")], prior_injuries=old)
    assert merges.insert_new_injuries_job(spark, first, work_dir=work).count() == 3
    before = files_of(work)
    second = write_feeds(spark, str(tmp_path / "two"), injury_reports=[line("p1"), line("p3"), line("p4", "2022")], prior_injuries=old)
    stored = merges.insert_new_injuries_job(spark, second, LATER, work_dir=work)
    assert sorted((r.player_id, r.season) for r in stored.collect()) == [("p0", 2023), ("p1", 2024), ("p2", 2023), ("p3", 2024), ("p4", 2022)]
    after = files_of(work)
    assert {f: after.get(f) for f in before} == before
    new = spark.read.parquet(*(after.keys() - before.keys()))
    assert sorted(r.player_id for r in new.collect()) == ["p3", "p4"]
    # Nothing new, then every line again.
    assert merges.insert_new_injuries_job(spark, second, LATER, work_dir=work).count() == 5
    assert merges.append_injuries_job(spark, second, LATER, work_dir=work).count() == 8


def test_a_stored_players_rows_lie_in_few_files(spark, tmp_path):
    rows = [stored_game(f"2024_{game:02}_AAA_BBB", f"p{player:03}") for game in range(1, 18) for player in range(200)]
    feeds = write_feeds(spark, str(tmp_path / "feeds"), prior_player_games=rows)
    joined = "spark.sql.adaptive.coalescePartitions.enabled"  # else so few rows make one file
    setting = spark.conf.get(joined)
    spark.conf.set(joined, "false")
    try:
        stored = lookups.clustered_fact_write(spark, feeds, work_dir=str(tmp_path / "work"))
    finally:
        spark.conf.set(joined, setting)
    ranges = stored.groupBy(F.input_file_name()).agg(F.min("player_id").alias("low"), F.max("player_id").alias("high")).collect()
    assert stored.count() == len(rows) and len(ranges) > 3
    assert sum(r.low <= "p077" <= r.high for r in ranges) <= 2


def test_append_to_a_table_without_rows(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.init_all()
    row = spark.createDataFrame([("p1", 2024, 1, None, "Out", DAY)], wh.read("fact_player_injury").schema)
    assert wh.append("fact_player_injury", row) == {"rows_after": 1, "inserted": 1, "updated": 0}
    assert wh.append("fact_player_injury", row.limit(0)) == {"rows_after": 1, "inserted": 0, "updated": 0}
