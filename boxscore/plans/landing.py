"""Landing jobs: copy requested seasons of the raw feeds into
season-partitioned Parquet, and read one season back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from boxscore import schemas
from boxscore.sources import feeds
from boxscore.sources.paths import join_path, shared_work_dir

ALL_SEASONS = tuple(range(2019, 2026))

INGEST_PLAYS_SQL = "SELECT " + ", ".join(
    f'CAST("{f.name}" AS FLOAT) AS "{f.name}"' if f.dataType == schemas.DOUBLE else f'"{f.name}"'
    for f in schemas.PLAYS.fields
) + " FROM plays WHERE season BETWEEN 2019 AND 2025"

INGEST_ROSTERS_SQL = "SELECT * FROM rosters WHERE season BETWEEN 2019 AND 2025"

INGEST_INJURIES_SQL = """
WITH r AS (
  SELECT *, coalesce(
    CAST(trunc(CASE WHEN regexp_matches(trim(season), '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
                     AND NOT isnan(TRY_CAST(trim(season) AS DOUBLE))
               THEN TRY_CAST(trim(season) AS DOUBLE) END) AS INTEGER), 2019) AS load_season
  FROM injury_reports)
SELECT * FROM r WHERE load_season BETWEEN 2019 AND 2025
"""

SEASON_SCAN_SQL = "SELECT " + ", ".join(
    f'CAST("{f.name}" AS FLOAT) AS "{f.name}"' if f.dataType == schemas.DOUBLE else f'"{f.name}"'
    for f in schemas.PLAYS.fields
) + " FROM plays WHERE season = 2024"


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or join_path(shared_work_dir(spark, "landing"), name)


def ingest_plays(spark: SparkSession, data_dir: str, seasons: Sequence[int] = ALL_SEASONS,
                 out_dir: str | None = None) -> DataFrame:
    """Land the play feed's requested seasons; the landed rows read back."""
    return feeds.ingest_plays(spark, data_dir, _out(spark, out_dir, "plays"), seasons)


def ingest_rosters(spark: SparkSession, data_dir: str, seasons: Sequence[int] = ALL_SEASONS,
                   out_dir: str | None = None) -> DataFrame:
    """Land the roster feed's requested seasons (feed order kept); the landed rows read back."""
    return feeds.ingest_rosters(spark, data_dir, _out(spark, out_dir, "rosters"), seasons)


def ingest_injuries(spark: SparkSession, data_dir: str, seasons: Sequence[int] = ALL_SEASONS,
                    out_dir: str | None = None) -> DataFrame:
    """Land injury lines by load season (the first requested season for junk season text)."""
    return feeds.ingest_injuries(spark, data_dir, _out(spark, out_dir, "injuries"), seasons)


def season_scan(spark: SparkSession, data_dir: str, season: int = 2024, required: bool = True,
                out_dir: str | None = None) -> DataFrame:
    """Land the play feed, then read one season of it back (partition
    pruned); a missing required season fails, a missing optional one is
    skipped with an empty result."""
    landed = _out(spark, out_dir, "plays")
    feeds.ingest_plays(spark, data_dir, landed, [season])
    return feeds.season_scan(spark, landed, season, required, schema=feeds.narrowed(schemas.PLAYS))
