"""Physical plan checks: the rollup is one scan and one shuffle, filters and
column pruning reach the Parquet scan, season reads prune partitions and no
job plans a Python UDF."""

from __future__ import annotations

import os

import pytest

from boxscore.operators.merge import new_rows_only
from boxscore.operators.upserts import INJURY_KEY
from boxscore.plans import reports, rollups
from boxscore.sources import feeds
from boxscore.sources.tables import FeedTables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_player_game_stats_is_one_scan_one_shuffle(spark, sf001):
    plan = plan_text(rollups.player_game_stats(spark, sf001))
    assert plan.count("FileScan parquet") == 1
    assert plan.count("Exchange") == 1
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" not in plan


def test_rollup_reads_only_needed_columns(spark, sf001):
    plan = plan_text(rollups.player_game_stats(spark, sf001))
    assert "desc:" not in plan and "epa:" not in plan
    assert "IsNotNull(game_id)" in plan


@pytest.mark.parametrize("job", [reports.latest_play_versions, reports.duplicate_plays_report])
def test_play_dedupe_collapses_copies_before_grouping(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    assert "REPARTITION_BY_COL" not in plan
    # One plan for every size: copies collapse before the first shuffle.
    assert plan.count("FileScan parquet") == 1 and plan.count("Exchange") == 2
    assert plan.rindex("HashAggregate") > plan.rindex("Exchange")


def test_season_leaders_limit_before_shuffle(spark, sf001):
    plan = plan_text(rollups.season_leaders_top_k(spark, sf001))
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("job", [
    rollups.player_game_stats, rollups.season_player_totals, rollups.team_season_offense,
     reports.duplicate_plays_report,
    reports.weekly_injury_summary,
])
def test_no_python_udf(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_season_read_prunes_partitions(spark, sf001, work_dir):
    landed = os.path.join(work_dir, "plays")
    feeds.ingest_plays(spark, sf001, landed, [2023, 2024])
    df = feeds.season_scan(spark, landed, 2024, True)
    plan = plan_text(df)
    assert "PartitionFilters: [isnotnull(season" in plan and "= 2024)" in plan
    assert {r["season"] for r in df.select("season").distinct().collect()} == {2024}


def test_stored_injuries_are_not_broadcast(spark, sf001):
    # Stored lines repeat, so that their files stay small while they are many.
    lines = FeedTables(spark, sf001).prior("fact_player_injury")
    new = new_rows_only(lines, lines.where("season > 2020"), INJURY_KEY)
    assert new.count() == 0
    assert "Broadcast" not in plan_text(new) and "SortMergeJoin" in plan_text(new)
