"""Season-job summaries compared with reference SQL run by DuckDB over the
same tables: one load, a rerun, a load resumed after a stop, the whole
season job, staging, the transform and a backfill of every season."""

from __future__ import annotations

import pytest

from boxscore.plans import season
from tests.conftest import assert_same_rows

CASES = [
    ("stage_tables", season.stage_tables, season.STAGE_TABLES_SQL),
    ("run_transform", season.run_transform_job, season.RUN_TRANSFORM_SQL),
    ("run_load", season.run_load_job, season.RUN_LOAD_SQL),
    ("rerun_season_load", season.rerun_season_load, season.RERUN_SEASON_LOAD_SQL),
    ("resume_load_after_stop", season.resume_load_after_stop, season.RESUME_LOAD_AFTER_STOP_SQL),
    ("season_etl", season.season_etl, season.SEASON_ETL_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_season_summary_matches_reference_sql(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_backfill_matches_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(season.backfill_seasons(spark, data_dir), season.BACKFILL_SEASONS_SQL, data_dir)
