"""Declared schemas: the raw feeds as they arrive and the warehouse tables.

A warehouse table is described by a :class:`TableSpec`: its columns with
Spark types, the declared maximum length of each text column, the default
an omitted column takes, and the key (if any).  The operators read these
specs instead of hard-coding column lists.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

STR = StringType()
INT = IntegerType()
LONG = LongType()
FLOAT = FloatType()
DOUBLE = DoubleType()
SHORT = ShortType()
TINY = ByteType()
DATE = DateType()
TS = TimestampType()
TS_NTZ = TimestampNTZType()


def struct(*cols: tuple[str, DataType]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


# --------------------------------------------------------------------------
# Raw feeds
# --------------------------------------------------------------------------

PLAYS = struct(
    ("game_id", STR), ("play_id", LONG), ("season", INT), ("week", INT), ("game_date", STR),
    ("posteam", STR), ("defteam", STR), ("qtr", INT), ("down", FLOAT), ("ydstogo", FLOAT),
    ("yardline_100", FLOAT), ("play_type", STR), ("desc", STR),
    ("pass_attempt", FLOAT), ("rush_attempt", FLOAT), ("complete_pass", FLOAT),
    ("pass_touchdown", FLOAT), ("interception", FLOAT), ("rush_touchdown", FLOAT),
    ("passing_yards", FLOAT), ("receiving_yards", FLOAT), ("rushing_yards", FLOAT),
    ("yards_gained", FLOAT), ("fumble", FLOAT), ("fumble_lost", FLOAT),
    ("passer_player_id", STR), ("passer_player_name", STR),
    ("rusher_player_id", STR), ("rusher_player_name", STR),
    ("receiver_player_id", STR), ("receiver_player_name", STR),
    ("drive", INT), ("game_seconds_remaining", FLOAT), ("posteam_score", INT),
    ("defteam_score", INT), ("score_differential", INT), ("shotgun", FLOAT),
    ("penalty_type", STR),
    ("air_yards", DOUBLE), ("yards_after_catch", DOUBLE), ("epa", DOUBLE), ("wpa", DOUBLE),
    ("wp", DOUBLE), ("home_wp", DOUBLE), ("away_wp", DOUBLE), ("qb_epa", DOUBLE),
    ("cp", DOUBLE), ("xyac_mean_yardage", DOUBLE),
    ("ingested_at", TS_NTZ),
)

SCHEDULES = struct(
    ("game_id", STR), ("season", INT), ("game_type", STR), ("week", INT), ("gameday", DATE),
    ("gametime", STR), ("away_team", STR), ("home_team", STR), ("away_score", INT),
    ("home_score", INT), ("game_status", STR), ("stadium", STR), ("roof", STR),
    ("updated_at", TS_NTZ),
)

ROSTERS = struct(
    ("src_seq", LONG), ("season", INT), ("team", STR), ("position", STR),
    ("depth_chart_position", STR), ("jersey_number", INT), ("status", STR), ("player_id", STR),
    ("first_name", STR), ("last_name", STR), ("birth_date", DATE), ("height", INT),
    ("weight", INT), ("years_exp", INT),
)

INJURY_REPORTS = struct(
    ("season", STR), ("game_type", STR), ("team", STR), ("week", STR), ("player_id", STR),
    ("position", STR), ("full_name", STR), ("injury_type", STR), ("secondary_injury", STR),
    ("status", STR), ("practice_status", STR), ("date_modified", TS_NTZ),
)

TEAMS = struct(
    ("team_id", INT), ("team_abbr", STR), ("team_name", STR), ("city", STR),
    ("conference", STR), ("division", STR), ("active", TINY),
)

DRIVES = struct(
    ("game_id", STR), ("drive", LONG), ("posteam", STR), ("qtr_start", INT),
    ("time_of_possession", STR), ("result", STR), ("ingested_at", TS_NTZ),
)

FEEDS: dict[str, StructType] = {
    "plays": PLAYS,
    "schedules": SCHEDULES,
    "rosters": ROSTERS,
    "injury_reports": INJURY_REPORTS,
    "teams": TEAMS,
    "drives": DRIVES,
}


# --------------------------------------------------------------------------
# Warehouse tables
# --------------------------------------------------------------------------


@dataclass(frozen=True)
class Column:
    name: str
    dtype: DataType
    length: int | None = None  # declared maximum characters for text
    default: object = None  # value an omitted column takes


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    key: tuple[str, ...] = field(default_factory=tuple)
    # Storage partition as a function of the row (of its key, for keyed
    # tables), so a merge touches only the partitions its source rows map to.
    partition_of: Callable[[], object] | None = field(default=None, compare=False)

    @property
    def schema(self) -> StructType:
        return StructType([StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")

    @property
    def lengths(self) -> dict[str, int]:
        return {c.name: c.length for c in self.columns if c.length is not None}


def _c(name: str, dtype: DataType, length: int | None = None, default: object = None) -> Column:
    return Column(name, dtype, length, default)


AUDIT = (_c("created_at", TS), _c("updated_at", TS))

# The thirteen measures of a staged player-game row, in staging order.
STAGED_MEASURES = (
    "pass_attempts", "completions", "pass_yards", "pass_tds", "interception",
    "rush_attempts", "rush_yards", "rush_tds", "receptions", "rec_yards", "rec_tds",
    "total_tds", "fumbles",
)

# The same thirteen measures as the player-game fact names them.
FACT_MEASURES = (
    "pass_attempts", "pass_completions", "pass_yards", "pass_tds", "interception",
    "rush_attempts", "rush_yards", "rush_tds", "receptions", "rec_yards", "rec_tds",
    "total_tds", "fumbles",
)

# Staged name -> fact name, where they differ.
STAGE_TO_FACT = {"completions": "pass_completions"}

DIM_PLAYER = TableSpec(
    "dim_player",
    (
        _c("player_id", STR, 20), _c("first_name", STR, 100), _c("last_name", STR, 100),
        _c("full_name", STR, 200), _c("position", STR, 10), _c("birth_date", DATE),
        _c("height_cm", INT), _c("weight_kg", INT), _c("active", TINY, default=1),
        _c("current_team_id", INT), *AUDIT,
    ),
    ("player_id",),
)


def _game_season_part():
    """The season a game id starts with (``SSSS_WW_NNNNNNN``); any other id
    maps to its own first characters, made safe for a folder name; an empty or missing id maps to ``none``."""
    start = F.regexp_replace(F.substring(F.col("game_id"), 1, 4), "[^0-9A-Za-z]", "_")
    return F.when(start != "", start).otherwise("none")


def _injury_season_part():
    """The injury line's season; lines without one share a partition."""
    return F.coalesce(F.col("season").cast("string"), F.lit("none"))


FACT_PLAYER_GAME = TableSpec(
    "fact_player_game",
    (
        _c("game_id", STR, 20), _c("player_id", STR, 20), _c("team_id", INT),
        _c("opponent_team_id", INT), _c("date_key", INT), _c("snaps", INT, default=0),
        *(_c(m, INT, default=0) for m in FACT_MEASURES),
        _c("fantasy_points", DecimalType(6, 2), default=0), *AUDIT,
    ),
    ("game_id", "player_id"),
    _game_season_part,
)

FACT_PLAYER_INJURY = TableSpec(
    "fact_player_injury",
    (
        _c("player_id", STR, 20), _c("season", SHORT), _c("week", TINY),
        _c("injury_type", STR, 100), _c("status", STR, 50), _c("created_at", TS),
    ),
    (),
    _injury_season_part,
)

META_RUN_STATE = TableSpec(
    "meta_run_state",
    (
        _c("pipeline_name", STR, 100), _c("last_run_at", TS_NTZ), _c("last_game_date", DATE),
        _c("notes", STR), *AUDIT,
    ),
    ("pipeline_name",),
)

STG_PLAYERS = TableSpec(
    "stg_players",
    (
        _c("player_id", STR, 20), _c("first_name", STR, 100), _c("last_name", STR, 100),
        _c("full_name", STR, 200), _c("position", STR, 10), _c("birth_date", DATE),
        _c("src_seq", LONG),
    ),
)

STG_PLAYER_GAME = TableSpec(
    "stg_player_game",
    (
        _c("game_id", STR, 20), _c("player_id", STR, 20),
        *(_c(m, INT, default=0) for m in STAGED_MEASURES),
    ),
)

STG_INJURIES = TableSpec(
    "stg_injuries",
    (
        _c("player_id", STR, 20), _c("season", SHORT), _c("week", TINY),
        _c("injury_type", STR, 100), _c("status", STR, 50),
    ),
)

DIM_DATE = TableSpec(
    "dim_date",
    (
        _c("date_key", INT), _c("date", DATE), _c("year", SHORT), _c("month", TINY),
        _c("day", TINY), _c("weekday", TINY), _c("is_weekend", TINY), _c("season", STR, 10),
        _c("is_playoffs", TINY),
    ),
    ("date_key",),
)

DIM_TEAM = TableSpec(
    "dim_team",
    (
        _c("team_id", INT), _c("team_name", STR, 100), _c("city", STR, 100),
        _c("abbreviation", STR, 10), _c("conference", STR, 10), _c("division", STR, 50),
        _c("active", TINY, default=1),
    ),
    ("team_id",),
)

DIM_GAME = TableSpec(
    "dim_game",
    (
        _c("game_id", STR, 20), _c("season", SHORT), _c("week", TINY), _c("game_date", DATE),
        _c("home_team_id", INT), _c("away_team_id", INT), _c("home_score", INT),
        _c("away_score", INT), _c("status", STR, 50), _c("venue", STR, 128),
        _c("created_at", TS),
    ),
    ("game_id",),
)

FACT_TEAM_GAME = TableSpec(
    "fact_team_game",
    (
        _c("game_id", STR, 20), _c("team_id", INT), _c("opponent_team_id", INT),
        _c("date_key", INT), _c("total_yards", INT), _c("passing_yards", INT),
        _c("rushing_yards", INT), _c("points_scored", INT), _c("points_allowed", INT),
        _c("turnovers", INT), _c("time_of_possession_sec", INT), _c("win_flag", TINY),
        *AUDIT,
    ),
    ("game_id", "team_id"),
)

WAREHOUSE: dict[str, TableSpec] = {
    s.name: s
    for s in (
        DIM_DATE, DIM_TEAM, DIM_PLAYER, DIM_GAME, FACT_TEAM_GAME, FACT_PLAYER_GAME,
        FACT_PLAYER_INJURY, STG_PLAYERS, STG_PLAYER_GAME, STG_INJURIES, META_RUN_STATE,
    )
}

# Where the earlier-load state of each warehouse table is found among the feeds.
PRIOR_TABLES = {
    "dim_player": "prior_players",
    "fact_player_game": "prior_player_games",
    "fact_player_injury": "prior_injuries",
    "meta_run_state": "prior_run_state",
}

# Columns without which a feed cannot be loaded: absent ones would read as NULL.
ROSTER_KEY_COLUMNS = ("player_id", "first_name", "last_name", "position", "season", "src_seq")
PLAY_STAT_COLUMNS = (
    "game_id", "season", "passer_player_id", "rusher_player_id", "receiver_player_id", "pass_attempt", "rush_attempt",
    "complete_pass", "passing_yards", "rushing_yards", "receiving_yards", "pass_touchdown", "rush_touchdown", "interception",
)
