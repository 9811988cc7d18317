"""Reads served by the warehouse's declared indexes.

Parquet has no B-tree; these are plain filters that Spark pushes into the
Parquet scan (row-group statistics skip data), and they skip the most when
the table was written clustered by the filtered columns
(:func:`clustered_layout`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxscore.schemas import FACT_MEASURES

GAME_LOG_COLUMNS = ["game_id", "player_id", "date_key", *FACT_MEASURES]


def yardage_leaders(fact: DataFrame, k: int) -> DataFrame:
    """The first ``k`` player-game rows by pass, rush then receiving yards,
    all descending, ties broken by game_id and player_id ascending.

    A global top-k: Spark plans ``orderBy().limit(k)`` as a per-partition
    top-k followed by a merge of k rows per partition
    (TakeOrderedAndProject), never a full sort.
    """
    order = [F.desc("pass_yards"), F.desc("rush_yards"), F.desc("rec_yards"),
             F.asc("game_id"), F.asc("player_id")]
    top = fact.select("game_id", "player_id", "pass_yards", "rush_yards", "rec_yards").orderBy(*order).limit(k)
    # The window runs over at most k rows.
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "game_id", "player_id", "pass_yards", "rush_yards", "rec_yards")


def player_game_log(fact: DataFrame, player_id: str) -> DataFrame:
    """Every stored row of one player (exact id match)."""
    return fact.where(F.col("player_id") == F.lit(player_id)).select(*GAME_LOG_COLUMNS)


def game_box_score(fact: DataFrame, game_id: str) -> DataFrame:
    """Every stored row of one game (exact id match)."""
    return fact.where(F.col("game_id") == F.lit(game_id)).select(*GAME_LOG_COLUMNS)


def player_games_by_date_range(fact: DataFrame, lo: int, hi: int) -> DataFrame:
    """Stored rows with ``lo <= date_key <= hi``; a NULL date key never matches."""
    return fact.where(F.col("date_key").between(int(lo), int(hi))).select(*GAME_LOG_COLUMNS)


def players_by_surname(dim: DataFrame, last_name: str) -> DataFrame:
    """Players whose surname equals ``last_name`` exactly."""
    return dim.where(F.col("last_name") == F.lit(last_name))


def players_by_position_active(dim: DataFrame, position: str, active: int) -> DataFrame:
    """Players with exactly this position and active flag."""
    return dim.where((F.col("position") == F.lit(position)) & (F.col("active") == F.lit(int(active))))


def injury_history(fact: DataFrame, player_id: str, season: int | None = None,
                   week: int | None = None) -> DataFrame:
    """A player's stored injury lines, optionally for one season and week."""
    cond = F.col("player_id") == F.lit(player_id)
    if season is not None:
        cond = cond & (F.col("season") == F.lit(int(season)))
    if week is not None:
        cond = cond & (F.col("week") == F.lit(int(week)))
    return fact.where(cond)


def clustered_layout(df: DataFrame, columns: list[str], partitions: int | None = None,
                     tiebreak: list[str] | None = None) -> DataFrame:
    """Lay rows out by ``columns``: range-partitioned (sampled boundaries,
    so every output file covers a narrow key range) and sorted within each
    partition, so Parquet min/max statistics let filtered reads skip files
    and row groups.  Rows are unchanged.

    ``tiebreak`` columns (by default the fact's key columns game_id and
    player_id, where present) extend the range key, so one hot value of the
    leading column can still be split across partitions."""
    extra = tiebreak if tiebreak is not None else [c for c in ("game_id", "player_id") if c in df.columns]
    key = list(columns) + [c for c in extra if c not in columns]
    ranged = df.repartitionByRange(partitions, *key) if partitions else df.repartitionByRange(*key)
    return ranged.sortWithinPartitions(*key)
