"""Jobs whose rows carry the run time: every other column is compared with
reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from boxscore.plans import dimensions, merges
from tests.conftest import assert_same_rows

STAMPS = ("created_at", "updated_at")

CASES = [
    ("upsert_players", merges.upsert_players_job, merges.UPSERT_PLAYERS_ROWS_SQL, STAMPS),
    ("upsert_player_games", merges.upsert_player_games_job, merges.UPSERT_PLAYER_GAMES_ROWS_SQL, STAMPS),
    ("append_injuries", merges.append_injuries_job, merges.APPEND_INJURIES_ROWS_SQL, ("created_at",)),
    ("insert_new_injuries", merges.insert_new_injuries_job, merges.INSERT_NEW_INJURIES_ROWS_SQL, ("created_at",)),
    ("game_dimension", dimensions.game_dimension, dimensions.GAME_DIMENSION_ROWS_SQL, ("created_at",)),
    ("team_game_facts", dimensions.team_game_facts, dimensions.TEAM_GAME_FACTS_ROWS_SQL,
     STAMPS + ("turnovers", "time_of_possession_sec")),
]


@pytest.mark.parametrize("name,job,sql,drop", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_rows_match_reference_sql(spark, request, folder, name, job, sql, drop):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir).drop(*drop), sql, data_dir)


def test_rosters_without_birth_dates_keep_the_stored_ones(spark, tiny, work_dir):
    feed = os.path.join(work_dir, "feed")
    os.makedirs(feed)
    for name in os.listdir(tiny):
        if name != "rosters.parquet":
            os.symlink(os.path.join(tiny, name), os.path.join(feed, name))
    pq.write_table(pq.read_table(os.path.join(tiny, "rosters.parquet")).drop_columns(["birth_date"]), os.path.join(feed, "rosters.parquet"))
    stored = {r.player_id: r.birth_date for r in spark.read.parquet(os.path.join(tiny, "prior_players.parquet")).collect()}
    merged = {r.player_id: r.birth_date for r in merges.upsert_players_job(spark, feed, work_dir=work_dir).collect()}
    assert any(stored.values()) and len(merged) > len(stored)
    assert {k: merged[k] for k in stored} == stored
