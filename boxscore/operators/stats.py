"""Play-level rows rolled up into per-game player statistics.

A play credits up to three players: the passer, the rusher and the receiver.
Each role is a filter, an id column and a set of summed measures.  The rollup
is written once, as data (:data:`ROLES`), and used two ways:

* :func:`player_game_stats` emits one small struct per credited role of each
  play (``inline`` of an array of structs) and groups once: one scan, one
  shuffle, no join.  Partial aggregation runs before the shuffle, so a
  quarterback who appears on a tenth of all plays is pre-summed per input
  split and the grouping key includes the game, which bounds any one group.
* :func:`role_stats` gives a single role's table, and
  :func:`combine_role_stats` merges separately computed role tables with
  full outer joins, for callers that already hold them.  Both forms give the
  same rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from boxscore.functions import date_to_key, key_to_date

KEYS = ("game_id", "player_id")


@dataclass(frozen=True)
class Role:
    name: str
    flag: str  # the play qualifies when this flag equals 1
    id_column: str  # the credited player's id column
    count_as: str  # output name of the row count
    sums: tuple[tuple[str, str], ...]  # (output name, summed play column)

    @property
    def measures(self) -> list[str]:
        return [self.count_as, *[o for o, _ in self.sums]]


PASSING = Role(
    "passing", "pass_attempt", "passer_player_id", "pass_attempts",
    (("completions", "complete_pass"), ("pass_yards", "passing_yards"),
     ("pass_tds", "pass_touchdown"), ("interception", "interception")),
)
RUSHING = Role(
    "rushing", "rush_attempt", "rusher_player_id", "rush_attempts",
    (("rushing_yards", "rushing_yards"), ("rush_tds", "rush_touchdown")),
)
RECEIVING = Role(
    "receiving", "complete_pass", "receiver_player_id", "receptions",
    (("rec_yards", "receiving_yards"), ("rec_tds", "pass_touchdown")),
)
ROLES = (PASSING, RUSHING, RECEIVING)

# Every measure of a player-game row, in output order.
MEASURES = [m for r in ROLES for m in r.measures] + ["total_tds"]
TD_MEASURES = [m for r in ROLES for m in r.measures if m.endswith("_tds")]

PLAYER_GAME_SCHEMA = StructType(
    [StructField(k, StringType(), True) for k in KEYS]
    + [StructField(m, LongType(), True) for m in MEASURES]
)


def role_stats(plays: DataFrame, role: Role) -> DataFrame:
    """One row per (game_id, role player) over the role's qualifying plays.

    The row count is the number of plays; sums skip NULL and NaN and are 0
    when nothing remains.  Rows with a NULL game or player id give no row.
    """
    rows = plays.where(
        f"coalesce(`{role.flag}` = 1, false) AND game_id IS NOT NULL AND `{role.id_column}` IS NOT NULL"
    )
    aggs = [f"count(1) AS `{role.count_as}`"] + [
        f"CAST(coalesce(sum(nanvl(CAST(`{src}` AS DOUBLE), CAST(NULL AS DOUBLE))), 0D) AS BIGINT) AS `{out}`"
        for out, src in role.sums
    ]
    return (
        rows.selectExpr("game_id", f"`{role.id_column}` AS player_id", *[f"`{c}`" for _, c in role.sums])
        .groupBy("game_id", "player_id")
        .agg(*[F.expr(a) for a in aggs])
    )


def passing_stats(plays: DataFrame) -> DataFrame:
    """Passing sums per game and passer."""
    return role_stats(plays, PASSING)


def rushing_stats(plays: DataFrame) -> DataFrame:
    """Rushing sums per game and rusher."""
    return role_stats(plays, RUSHING)


def receiving_stats(plays: DataFrame) -> DataFrame:
    """Receiving sums per game and receiver."""
    return role_stats(plays, RECEIVING)


def _role_struct_sql(role: Role) -> str:
    """SQL for the struct a play emits for ``role``: its player id and a
    value for every measure (NULL outside this role), or NULL when the play
    does not credit the role.

    Written as SQL text so the whole expression reaches the JVM in one call
    instead of one call per column function."""
    own = {role.count_as: "1D"}
    for out, src in role.sums:
        own[out] = f"nanvl(CAST(`{src}` AS DOUBLE), CAST(NULL AS DOUBLE))"
    fields = [f"'player_id', `{role.id_column}`"]
    for r in ROLES:
        for m in r.measures:
            fields.append(f"'{m}', {own.get(m, 'CAST(NULL AS DOUBLE)')}")
    qualifies = f"coalesce(`{role.flag}` = 1, false) AND `{role.id_column}` IS NOT NULL"
    return f"CASE WHEN {qualifies} THEN named_struct({', '.join(fields)}) END"


def player_game_stats(plays: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Roll plays up into one row per (game_id, player_id).

    Every delivered row counts, repeats and re-sends included.  total_tds
    adds passing, rushing and receiving touchdowns, so a scoring pass counts
    for both passer and receiver.

    ``carry`` names game-level play columns (such as season and week, which
    all plays of a game share) to keep on each row; they ride along in the
    same aggregation instead of a second pass and a join.
    """
    roles = ", ".join(_role_struct_sql(r) for r in ROLES)
    credited = (
        plays.where("game_id IS NOT NULL")
        .selectExpr("game_id", *[f"`{c}`" for c in carry], f"inline(array({roles}))")
        # A role the play does not credit is a NULL struct, which inline
        # turns into a row of NULLs; credited roles always carry an id.
        .where("player_id IS NOT NULL")
    )
    sums = [f"CAST(coalesce(sum(`{m}`), 0D) AS BIGINT) AS `{m}`" for r in ROLES for m in r.measures]
    carried = [f"min(`{c}`) AS `{c}`" for c in carry]
    total = " + ".join(f"`{m}`" for m in TD_MEASURES)
    out = credited.groupBy("game_id", "player_id").agg(*[F.expr(e) for e in sums + carried])
    return out.selectExpr("game_id", "player_id", *[f"`{m}`" for m in MEASURES[:-1]],
                          f"CAST({total} AS BIGINT) AS total_tds", *[f"`{c}`" for c in carry])


def with_total_tds(df: DataFrame) -> DataFrame:
    """Add total_tds as the sum of every ``*_tds`` measure present."""
    tds = [c for c in df.columns if c.endswith("_tds") and c != "total_tds"]
    total = reduce(lambda a, b: a + b, [F.coalesce(F.col(c), F.lit(0)) for c in tds], F.lit(0))
    return df.withColumn("total_tds", total.cast("bigint"))


def combine_role_stats(passing: DataFrame | None, rushing: DataFrame | None,
                       receiving: DataFrame | None) -> DataFrame:
    """Full-outer-join separately computed role tables on (game_id, player_id).

    A missing or empty role contributes zeros, never missing columns; the
    output always has the full player-game schema.
    """
    tables = [t for t in (passing, rushing, receiving) if t is not None]
    if not tables:
        raise ValueError("at least one role table is needed for its session")
    merged = reduce(lambda a, b: a.join(b, list(KEYS), "full"), tables)
    have = set(merged.columns)
    cols = [*KEYS]
    for m in MEASURES[:-1]:
        cols.append(f"CAST(coalesce(`{m}`, 0) AS BIGINT) AS `{m}`" if m in have else f"CAST(0 AS BIGINT) AS `{m}`")
    return with_total_tds(merged.selectExpr(*cols))


def game_date_keys(schedules: DataFrame) -> DataFrame:
    """(game_id, date_key): each game's schedule date as YYYYMMDD, from its
    latest schedule row (re-sent rows share the date)."""
    dates = schedules.groupBy("game_id").agg(F.max_by("gameday", "updated_at").alias("gameday"))
    return dates.select("game_id", date_to_key("gameday").alias("date_key"))


def attach_game_dates(stats: DataFrame, schedules: DataFrame) -> DataFrame:
    """Add ``date_key`` (the game's schedule date as YYYYMMDD) to each row.

    Re-sent schedule rows share a gameday, so the schedule is first reduced
    to one date per game (the latest by ``updated_at``); a game missing from
    the schedule gets NULL.  The reduced schedule has one row per game, far
    smaller than the player rows, and the join is a plain left join that AQE
    may turn into a broadcast at run time when it is small.
    """
    return stats.join(game_date_keys(schedules), "game_id", "left")


def last_game_date(rows: DataFrame, key_col: str = "date_key") -> DataFrame:
    """One row: the largest date key read as a date, NULL when there is no
    row, no non-NULL key, no such column or the largest key is invalid."""
    spark = rows.sparkSession
    if key_col not in rows.columns:
        return spark.range(1).select(F.lit(None).cast("date").alias("last_game_date"))
    return rows.agg(key_to_date(F.max(key_col)).alias("last_game_date"))
