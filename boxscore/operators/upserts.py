"""The warehouse's four writes, each a pure function of (current table,
staged rows, run time) returning the next version of the table with an
``_action`` column (see :mod:`boxscore.operators.merge`)."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxscore.operators.merge import (
    append_rows,
    insert_new_rows,
    keyed_merge,
    new_rows_only,
    stamped_rows,
    ts_ntz_sql,
)
from boxscore.schemas import (
    DIM_PLAYER,
    FACT_PLAYER_GAME,
    FACT_PLAYER_INJURY,
    META_RUN_STATE,
    STAGE_TO_FACT,
    STAGED_MEASURES,
)

PLAYER_ATTRIBUTES = ["first_name", "last_name", "full_name", "position", "birth_date"]

# A season's winning player versions (or new injury lines) up to this many
# rows are broadcast into the merge, so the much larger stored table is
# never shuffled.
PLAYER_BROADCAST_LIMIT = 1_000_000
INJURY_BROADCAST_LIMIT = 1_000_000
INJURY_KEY = ["player_id", "season", "week", "injury_type", "status"]


def upsert_players(dim: DataFrame, winners: DataFrame, ts: datetime) -> DataFrame:
    """Type-1 upsert on player_id: the five attributes are overwritten (NULL
    included) and the player marked active; height, weight, team and
    created_at are kept.  ``winners`` holds one row per player_id; an
    attribute it has no column for keeps its stored values."""
    given = [c for c in PLAYER_ATTRIBUTES if c in winners.columns]
    updates = {c: f"`{c}`" for c in given}
    updates["active"] = "1"
    return keyed_merge(dim, winners.select("player_id", *given), DIM_PLAYER, updates, ts,
                       broadcast_limit=PLAYER_BROADCAST_LIMIT)


def fact_updates() -> dict[str, str]:
    """Fact measure <- staged measure (replaced, never added)."""
    return {STAGE_TO_FACT.get(m, m): f"`{m}`" for m in STAGED_MEASURES}


def upsert_player_games(fact: DataFrame, staged: DataFrame, ts: datetime) -> DataFrame:
    """Upsert on (game_id, player_id): the thirteen measures are replaced;
    team ids, date_key, snaps, fantasy points and created_at are kept.  New
    keys get snaps 0, fantasy points 0.00 and NULL team ids and date_key."""
    src = staged.select("game_id", "player_id", *STAGED_MEASURES)
    return keyed_merge(fact, src, FACT_PLAYER_GAME, fact_updates(), ts)


def add_injuries(fact: DataFrame, staged: DataFrame, ts: datetime, mode: str = "insert_new") -> DataFrame:
    """Add staged injury lines to the injury fact.

    ``insert_new`` (default) appends only distinct lines the fact does not
    already hold (NULL equal to NULL), so reruns add nothing; ``append``
    appends every staged line, as a table without a key would.
    """
    src = staged.select(*INJURY_KEY)
    if mode == "append":
        return append_rows(fact, src, FACT_PLAYER_INJURY, ts)
    if mode == "insert_new":
        return insert_new_rows(fact, src, FACT_PLAYER_INJURY, INJURY_KEY, ts, INJURY_BROADCAST_LIMIT)
    raise ValueError(f"unknown injury mode {mode!r}")


def new_injuries(fact: DataFrame, staged: DataFrame, ts: datetime, mode: str = "insert_new") -> DataFrame:
    """Only the rows that :func:`add_injuries` adds to ``fact``, for a table
    that can take them without being rewritten."""
    src = staged.select(*INJURY_KEY)
    if mode == "insert_new":
        src = new_rows_only(fact, src, INJURY_KEY, INJURY_BROADCAST_LIMIT)
    elif mode != "append":
        raise ValueError(f"unknown injury mode {mode!r}")
    return stamped_rows(src, FACT_PLAYER_INJURY, ts)


def update_run_state(state: DataFrame, pipeline_name: str, ts: datetime,
                     last_game: date | DataFrame | None) -> DataFrame:
    """Upsert the run-state row of ``pipeline_name``: last_run_at (UTC wall
    clock) and last_game_date (NULL overwrites too); notes are kept.

    ``last_game`` may be a one-row DataFrame with a ``last_game_date``
    column, so the date never has to travel through the driver.
    """
    spark: SparkSession = state.sparkSession
    if isinstance(last_game, DataFrame):
        src = last_game.select(
            F.lit(pipeline_name).alias("pipeline_name"),
            F.col("last_game_date").cast("date").alias("last_game_date"),
        )
    else:
        src = spark.range(1).select(
            F.lit(pipeline_name).alias("pipeline_name"),
            F.lit(last_game).cast("date").alias("last_game_date"),
        )
    updates = {"last_run_at": ts_ntz_sql(ts), "last_game_date": "last_game_date"}
    return keyed_merge(state, src, META_RUN_STATE, updates, ts)
