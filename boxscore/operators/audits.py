"""Checks of feeds and stored tables, and repairs of what they find."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


@dataclass(frozen=True)
class Reference:
    table: str
    column: str
    target: str


REFERENCES = (
    Reference("fact_player_game", "game_id", "dim_game"),
    Reference("fact_player_game", "player_id", "dim_player"),
    Reference("fact_player_game", "team_id", "dim_team"),
    Reference("fact_player_game", "opponent_team_id", "dim_team"),
    Reference("fact_player_game", "date_key", "dim_date"),
    Reference("fact_player_injury", "player_id", "dim_player"),
    Reference("dim_player", "current_team_id", "dim_team"),
)
TARGET_KEYS = {"dim_game": "game_id", "dim_player": "player_id", "dim_team": "team_id", "dim_date": "date_key"}


def missing_values(feed: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, rows, missing) for each listed column, from one scan.  A
    column that ``feed`` lacks has NULL for missing."""
    types = {f.name: f.dataType for f in feed.schema.fields}

    def missing(name: str) -> Column:
        if name not in types:
            return F.lit(None).cast("bigint")
        nan = F.isnan(name) if isinstance(types[name], (DoubleType, FloatType)) else F.lit(False)
        return F.count(F.when(F.col(name).isNull() | nan, 1))

    counts = feed.agg(F.count("*").alias("rows"), *(missing(x).alias(f"m{i}") for i, x in enumerate(columns)))
    each = F.array(*(F.struct(F.lit(x).alias("column_name"), F.col("rows"), F.col(f"m{i}").alias("missing")) for i, x in enumerate(columns)))
    return counts.select(F.inline(each))


def audit_references(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per reference between warehouse tables, with its filled and
    empty rows and those that lead nowhere.

    Each table is read once: its rows give both the values it refers to and
    the keys it offers.  Equal values are counted before they meet their key,
    so no value weighs more than one row, and nothing is joined.
    """
    entries = []
    for name, table in tables.items():
        own = [(i, x.target, x.column) for i, x in enumerate(REFERENCES) if x.table == name]
        if name in TARGET_KEYS:
            own.append((None, name, TARGET_KEYS[name]))
        each = F.array(*(F.struct(F.lit(i).cast("int").alias("reference"), F.lit(target).alias("target"), F.col(column).cast("string").alias("value"))
                         for i, target, column in own))
        entries.append(table.select(F.inline(each)))
    rows = entries[0]
    for more in entries[1:]:
        rows = rows.unionAll(more)
    counted = rows.groupBy("target", "value", "reference").agg(F.count("*").alias("n"))
    # At most one entry per reference to the target, and one for its key.
    met = counted.groupBy("target", "value").agg(F.bool_or(F.col("reference").isNull()).alias("known"), F.collect_list(F.struct("reference", "n")).alias("uses"))
    uses = met.select("value", "known", F.inline("uses")).where("reference IS NOT NULL")
    orphan = F.expr("value IS NOT NULL AND NOT known")
    found = uses.groupBy("reference").agg(
        F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("filled"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("empty"),
        F.sum(F.when(orphan, F.col("n"))).alias("orphan_rows"), F.count(F.when(orphan, 1)).alias("orphan_values"))
    spark = rows.sparkSession
    listed = spark.createDataFrame([(i, x.table, x.column, x.target) for i, x in enumerate(REFERENCES)], "reference int, table_name string, column_name string, target string")
    counts = [F.coalesce(F.col(x), F.lit(0)).alias(x) for x in ("filled", "empty", "orphan_rows", "orphan_values")]
    return listed.join(found, "reference", "left").select("table_name", "column_name", "target", *counts)


def _cleaned(player_id: str) -> Column:
    """An id without surrounding spaces, A-Z in lower case."""
    return F.translate(F.trim(F.col(player_id)), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def resolve_injury_players(reports: DataFrame, rosters: DataFrame) -> DataFrame:
    """The player behind each injury line, and how they were found.

    An id the rosters know stands; else one that equals exactly one known id
    but for case and surrounding spaces; a line without an id goes by its
    name, if the roster lines of that name have one id between them.  A name
    never overrules a delivered id.
    """
    known = rosters.where("player_id IS NOT NULL")
    ids = known.groupBy(_cleaned("player_id").alias("_clean")).agg(F.collect_set("player_id").alias("_ids"))
    full = F.concat(F.trim("first_name"), F.lit(" "), F.trim("last_name"))
    names = known.groupBy(full.alias("_name")).agg(F.min("player_id").alias("_low"), F.max("player_id").alias("_high"))
    names = names.where("_low = _high").select("_name", F.col("_low").alias("_by_name"))
    lines = reports.select("player_id", "full_name", "season", "week").withColumns({
        "_clean": _cleaned("player_id"), "_name": F.when(F.col("player_id").isNull(), F.trim("full_name"))})
    found = lines.join(ids, "_clean", "left").join(names, "_name", "left")
    method = (F.when(F.array_contains("_ids", F.col("player_id")), "exact").when(F.size("_ids") == 1, "cleaned")
              .when(F.col("_by_name").isNotNull(), "name").otherwise("none"))
    resolved = F.when(method == "exact", F.col("player_id")).when(method == "cleaned", F.get("_ids", F.lit(0))).otherwise(F.col("_by_name"))
    return found.select("player_id", "full_name", "season", "week", resolved.alias("resolved_id"), method.alias("method"))


def reconcile_games(schedules: DataFrame, plays: DataFrame, player_games: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per game that any of the tables knows: its status, its plays,
    the players these credit (``player_games``), the stored ones, and how many
    of either the other lacks.  Repeated rows count once.

    Nothing is joined: each table shrinks to its keys, and these meet in two
    aggregations, first per player, then per game.
    """
    keys = player_games.select("game_id", "player_id", F.lit(1).alias("credited"), F.lit(0).alias("stored")).unionAll(
        stored.select("game_id", "player_id", F.lit(0), F.lit(1)))
    players = keys.groupBy("game_id", "player_id").agg(F.max("credited").alias("credited"), F.max("stored").alias("stored"))
    counts = {"plays": F.lit(0), "credited": F.col("credited"), "stored": F.col("stored"),
              "missing": F.greatest(F.col("credited") - F.col("stored"), F.lit(0)), "extra": F.greatest(F.col("stored") - F.col("credited"), F.lit(0))}
    status = F.struct("updated_at", "game_status")
    nothing = F.lit(None).cast("struct<updated_at:timestamp_ntz,game_status:string>")
    none = [F.lit(0)] * 4
    facts = (players.select("game_id", nothing.alias("latest"), *(c.alias(name) for name, c in counts.items()))
             .unionAll(plays.select("game_id", "play_id").distinct().select("game_id", nothing, F.lit(1), *none))
             .unionAll(schedules.select("game_id", status, F.lit(0), *none)))
    games = facts.where("game_id IS NOT NULL").groupBy("game_id").agg(F.max("latest").alias("latest"), *(F.sum(c).alias(c) for c in counts))
    return games.select("game_id", F.col("latest.game_status").alias("status"), *counts)
