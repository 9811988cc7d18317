"""Hand-worked cases: small inputs built here, including odd rows (NULL
flags, NULL keys, NaN yards, repeated lines, junk numbers, overlong text).
All ids, names and values are made up for the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, StringType, StructField, StructType

from boxscore import schemas
from boxscore.functions import text_to_int_or_zero, text_to_number
from boxscore.operators import conform, stats
from boxscore.operators.merge import ACTION, merge_summary
from boxscore.operators.upserts import add_injuries, update_run_state, upsert_player_games, upsert_players

T0 = dt.datetime(2024, 1, 1, 12, 0, tzinfo=dt.timezone.utc)
T1 = dt.datetime(2024, 9, 20, 8, 30, tzinfo=dt.timezone.utc)

PLAY_COLS = ["game_id", "passer_player_id", "rusher_player_id", "receiver_player_id", "pass_attempt",
             "complete_pass", "passing_yards", "receiving_yards", "pass_touchdown", "interception",
             "rush_attempt", "rushing_yards", "rush_touchdown"]
PLAY_SCHEMA = StructType([StructField(c, StringType() if i < 4 else FloatType()) for i, c in enumerate(PLAY_COLS)])
NAN = float("nan")

# game, passer, rusher, receiver, att, comp, pyds, ryds(rec), ptd, int, rush, rush yds, rush td
PLAYS_31 = [
    ("G1", "QB1", None, "WR1", 1, 1, 20, 20, 0, 0, 0, None, 0),
    ("G1", "QB1", None, "WR1", 1, 1, 35, 35, 1, 0, 0, None, 0),
    ("G1", "QB1", None, "WR2", 1, 0, None, None, 0, 1, 0, None, 0),
    ("G1", None, "QB1", None, 0, 0, None, None, 0, 0, 1, 5, 1),
    ("G1", None, "RB1", None, 0, 0, None, None, 0, 0, 1, -3, 0),
    ("G1", "QB1", None, "RB1", 1, 1, 8, 8, 0, 0, 0, None, 0),
    ("G1", "QB1", None, None, None, None, None, None, None, None, None, None, None),
    ("G1", None, None, "WR1", 1, 1, 11, 11, 0, 0, 0, None, 0),
    ("G2", "QB2", None, "WR1", 1, 0, None, None, 0, 0, 0, None, 0),
    (None, None, "RB1", None, 0, 0, None, None, 0, 0, 1, 7, 0),
    ("G2", None, "RB1", None, 0, 0, None, None, 0, 0, 1, NAN, 0),
    ("G2", None, "RB1", None, 0, 0, None, None, 0, 0, 1, 4, 0),
]

EXPECTED_31 = {
    ("G1", "QB1"): (4, 3, 63, 1, 1, 1, 5, 1, 0, 0, 0, 2),
    ("G1", "RB1"): (0, 0, 0, 0, 0, 1, -3, 0, 1, 8, 0, 0),
    ("G1", "WR1"): (0, 0, 0, 0, 0, 0, 0, 0, 3, 66, 1, 1),
    ("G2", "QB2"): (1, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0),
    ("G2", "RB1"): (0, 0, 0, 0, 0, 2, 4, 0, 0, 0, 0, 0),
}


def _plays(spark, rows=PLAYS_31):
    typed = [tuple(None if v is None else (float(v) if i >= 4 else v) for i, v in enumerate(r)) for r in rows]
    return spark.createDataFrame(typed, PLAY_SCHEMA)


def _as_dict(df):
    return {(r["game_id"], r["player_id"]): tuple(r[m] for m in stats.MEASURES) for r in df.collect()}


def test_plays_to_player_games(spark):
    assert _as_dict(stats.player_game_stats(_plays(spark))) == EXPECTED_31


def test_join_form_equals_one_pass(spark):
    plays = _plays(spark)
    joined = stats.combine_role_stats(stats.passing_stats(plays), stats.rushing_stats(plays),
                                      stats.receiving_stats(plays))
    assert _as_dict(joined) == EXPECTED_31


def test_staged_rush_yards_are_real_yards(spark):
    staged = conform.conform_player_game(stats.player_game_stats(_plays(spark)))
    got = sorted(r["rush_yards"] for r in staged.collect())
    assert got == [-3, 0, 0, 4, 5]
    assert {r["fumbles"] for r in staged.collect()} == {0}
    assert staged.columns == ["game_id", "player_id", *schemas.STAGED_MEASURES]


def test_dropping_the_alias_gives_zero_rush_yards(spark):
    staged = conform.conform_player_game(stats.player_game_stats(_plays(spark)),
                                         aliases={"completions": ("completions",)})
    assert {r["rush_yards"] for r in staged.collect()} == {0}


def test_no_rushing_plays_keeps_full_schema(spark):
    only_passes = [r for r in PLAYS_31 if r[10] != 1]
    out = stats.player_game_stats(_plays(spark, only_passes))
    assert out.columns == ["game_id", "player_id", *stats.MEASURES]
    assert {r["rush_attempts"] for r in out.collect()} == {0}


def test_no_plays_gives_no_rows_and_full_schema(spark):
    out = stats.player_game_stats(_plays(spark, []))
    assert out.columns == ["game_id", "player_id", *stats.MEASURES]
    assert out.count() == 0
    joined = stats.combine_role_stats(*(stats.role_stats(_plays(spark, []), r) for r in stats.ROLES))
    assert joined.columns == out.columns and joined.count() == 0


# -- 3.2 roster versions into the player dimension ---------------------------

ROSTER_SCHEMA = StructType([
    StructField("src_seq", schemas.LONG), StructField("player_id", StringType()),
    StructField("first_name", StringType()), StructField("last_name", StringType()),
    StructField("position", StringType()), StructField("birth_date", schemas.DATE),
])
ROSTER_32 = [
    (1, "QB1", "Alex", "Stone", "QB", None),
    (2, "QB1", "Alex", "Stone", "QB", None),
    (3, "RB1", "Sam", "Reed", "RB", dt.date(1998, 1, 2)),
    (4, "RB1", "Sam", "Reed", "WR", dt.date(1998, 1, 2)),
    (5, "RB1", "Sam", "Reed", "RB", dt.date(1998, 1, 2)),
    (6, "WR1", None, "Vale", None, dt.date(2001, 3, 4)),
    (7, None, "Kim", "Hart", "TE", dt.date(2000, 5, 5)),
]


def _dim_target(spark):
    rows = [
        ("QB1", "Alex", "Stone", "Alex Stone", "QB", dt.date(1995, 9, 17), 190, 95, 0, 7, T0, T0),
        ("OLD", "Old", "Timer", "Old Timer", "K", dt.date(1980, 1, 1), 180, 80, 1, 3, T0, T0),
    ]
    return spark.createDataFrame(rows, schemas.DIM_PLAYER.schema)


def test_player_versions_keep_earliest_position(spark):
    versions = conform.player_versions(spark.createDataFrame(ROSTER_32, ROSTER_SCHEMA))
    got = sorted((r["player_id"] or "", r["src_seq"]) for r in versions.collect())
    assert got == [("", 7), ("QB1", 1), ("RB1", 3), ("RB1", 4), ("WR1", 6)]
    wr1 = versions.where(F.col("player_id") == "WR1").first()
    assert wr1["full_name"] is None


def test_roster_merge_into_dimension(spark):
    versions = conform.player_versions(spark.createDataFrame(ROSTER_32, ROSTER_SCHEMA))
    staged = conform.conform_players(versions)
    winners = conform.latest_per_key(staged, ["player_id"], "src_seq")
    merged = upsert_players(_dim_target(spark), winners, T1)
    rows = {r["player_id"]: r for r in merged.collect()}
    assert set(rows) == {"QB1", "RB1", "WR1", "OLD"}
    qb = rows["QB1"]
    assert (qb["full_name"], qb["birth_date"], qb["height_cm"], qb["active"]) == ("Alex Stone", None, 190, 1)
    assert qb["created_at"].astimezone(dt.timezone.utc) == T0
    assert qb["updated_at"].astimezone(dt.timezone.utc) == T1
    rb = rows["RB1"]
    assert (rb["position"], rb["height_cm"], rb["active"]) == ("WR", None, 1)
    assert rb["created_at"].astimezone(dt.timezone.utc) == T1
    wr = rows["WR1"]
    assert (wr["full_name"], wr["position"], wr["first_name"]) == ("", "UNK", "")
    old = rows["OLD"]
    assert old["updated_at"].astimezone(dt.timezone.utc) == T0 and old["position"] == "K"
    counts = merge_summary(merged).first()
    assert (counts["inserted"], counts["updated"]) == (2, 1)


# -- 3.3 injuries -----------------------------------------------------------

INJ_SCHEMA = StructType([StructField(c, StringType()) for c in
                         ["player_id", "season", "week", "injury_type", "status"]])
INJ_33 = [
    ("RB1", "2024", "3", "Knee", "Out"),
    ("RB1", "2024", "3", "Knee", "Out"),
    ("WR1", "n/a", "", None, "Questionable"),
    (None, "2024", "5", "Ankle", "Out"),
    ("QB1", "2024", "300", "Hand", "Out"),
]


def _staged_injuries(spark):
    lines = spark.createDataFrame(INJ_33, INJ_SCHEMA)
    return conform.enforce_lenient(conform.conform_injuries(lines), schemas.STG_INJURIES)


def test_injury_typing(spark):
    rows = sorted(_staged_injuries(spark).collect(), key=lambda r: (r["player_id"], r["week"] or 0))
    assert [r["player_id"] for r in rows] == ["QB1", "RB1", "RB1", "WR1"]
    assert rows[0]["week"] == 127
    assert rows[3]["season"] is None and rows[3]["week"] is None


@pytest.mark.parametrize("mode,after_one,after_two", [("insert_new", 3, 3), ("append", 4, 8)])
def test_injury_modes(spark, mode, after_one, after_two):
    empty = spark.createDataFrame([], schemas.FACT_PLAYER_INJURY.schema)
    staged = _staged_injuries(spark)
    once = add_injuries(empty, staged, T0, mode).drop(ACTION)
    once = spark.createDataFrame(once.collect(), schemas.FACT_PLAYER_INJURY.schema)
    twice = add_injuries(once, staged, T1, mode).drop(ACTION)
    assert (once.count(), twice.count()) == (after_one, after_two)


# -- 3.4 coercion -----------------------------------------------------------

@pytest.mark.parametrize("text,as_int,as_number", [
    ("12", 12, 12.0), ("12.7", 12, 12.7), ("-3.9", -3, -3.9), ("1e2", 100, 100.0),
    (" 7", 7, 7.0), ("2024.0", 2024, 2024.0),
    ("abc", 0, None), ("", 0, None), ("NaN", 0, None), (None, 0, None), ("1d", 0, None),
])
def test_coercion(spark, text, as_int, as_number):
    df = spark.createDataFrame([(text,)], "v string")
    r = df.select(text_to_int_or_zero("v").alias("i"), text_to_number("v").alias("n")).first()
    assert r["i"] == as_int
    if as_number is None:
        assert r["n"] is None
    else:
        assert math.isclose(r["n"], as_number)


# -- 3.5 fact upsert and run state -----------------------------------------

def test_fact_upsert_replaces_measures(spark):
    target_row = {c.name: c.default for c in schemas.FACT_PLAYER_GAME.columns}
    target_row.update(game_id="G1", player_id="QB1", pass_yards=50, snaps=60, fumbles=1,
                      fantasy_points=decimal.Decimal("0.00"), created_at=T0, updated_at=T0)
    target = spark.createDataFrame([tuple(target_row[c] for c in schemas.FACT_PLAYER_GAME.names)],
                                   schemas.FACT_PLAYER_GAME.schema)
    staged = conform.conform_player_game(stats.player_game_stats(_plays(spark)))
    merged = upsert_player_games(target, staged, T1)
    qb = merged.where((F.col("game_id") == "G1") & (F.col("player_id") == "QB1")).first()
    assert (qb["pass_yards"], qb["snaps"], qb["fumbles"], qb["pass_completions"]) == (63, 60, 0, 3)
    counts = merge_summary(merged).first()
    assert (counts["inserted"], counts["updated"]) == (4, 1)
    new = merged.where(F.col("player_id") == "WR1").first()
    assert new["snaps"] == 0 and float(new["fantasy_points"]) == 0.0 and new["date_key"] is None


def test_last_game_date(spark):
    df = spark.createDataFrame([(20240908,), (20240915,), (None,)], "date_key int")
    assert stats.last_game_date(df).first()[0] == dt.date(2024, 9, 15)
    assert stats.last_game_date(df.where("false")).first()[0] is None
    assert stats.last_game_date(df.select(F.lit(1).alias("x"))).first()[0] is None
    bad = spark.createDataFrame([(20241399,)], "date_key int")
    assert stats.last_game_date(bad).first()[0] is None


def test_run_state_upsert(spark):
    state = spark.createDataFrame(
        [("pbp_load", dt.datetime(2024, 2, 20, 6), dt.date(2024, 1, 1), "keep me", T0, T0)],
        schemas.META_RUN_STATE.schema,
    )
    out = update_run_state(state, "pbp_load", T1, None).drop(ACTION)
    r = out.first()
    assert r["last_run_at"] == dt.datetime(2024, 9, 20, 8, 30)
    assert r["last_game_date"] is None and r["notes"] == "keep me"
    assert r["created_at"].astimezone(dt.timezone.utc) == T0
    added = update_run_state(state, "other", T1, dt.date(2024, 9, 15)).drop(ACTION)
    assert added.count() == 2
    other = added.where(F.col("pipeline_name") == "other").first()
    assert other["notes"] is None and other["last_game_date"] == dt.date(2024, 9, 15)


# -- 3.6 staging limits ------------------------------------------------------

def test_strict_fails_on_long_key_and_lenient_cuts(spark):
    long_id = "P" * 21
    players = spark.createDataFrame([(long_id, "A", "B", "A B", "QB", None, 1)],
                                    schemas.STG_PLAYERS.schema)
    with pytest.raises(Exception, match="stg_players.player_id"):
        conform.enforce_strict(players, schemas.STG_PLAYERS).collect()
    lines = spark.createDataFrame([(long_id, "2024", "1", "Knee", "Out")], INJ_SCHEMA)
    cut = conform.enforce_lenient(conform.conform_injuries(lines), schemas.STG_INJURIES).first()
    assert cut["player_id"] == "P" * 20


def test_injury_fact_pads_absent_columns(spark, caplog):
    lines = spark.createDataFrame([("RB1", "2024", "3", "Knee")], "player_id string, season string, "
                                  "week string, injury_type string")
    out = conform.injury_fact(lines)
    assert out.columns == ["player_id", "season", "week", "injury_type", "status"]
    assert out.first()["status"] is None
    with pytest.raises(KeyError):
        conform.injury_fact(lines.drop("player_id"))


def test_rename_ignores_absent_and_rejects_duplicates(spark):
    df = spark.createDataFrame([(1, 2)], "completions int, pass_completions int")
    assert conform.rename_columns(df, {"nope": "x"}).columns == ["completions", "pass_completions"]
    with pytest.raises(ValueError):
        conform.rename_columns(df, {"pass_completions": "completions"})
    with pytest.raises(KeyError):
        conform.project_required(df, ["completions", "missing"])


def test_staging_modes(spark, tmp_path):
    from boxscore.sources.warehouse import Warehouse

    wh = Warehouse(spark, str(tmp_path / "wh"))
    rows = spark.createDataFrame([("P1", 2024, 3, "Knee", "Out")], schemas.STG_INJURIES.schema)
    assert wh.write_staging("stg_injuries", rows) == 1
    assert wh.write_staging("stg_injuries", rows, "append") == 1
    assert wh.read("stg_injuries").count() == 2
    assert wh.write_staging("stg_injuries", rows, "replace") == 1
    assert wh.read("stg_injuries").count() == 1
    with pytest.raises(FileExistsError):
        wh.write_staging("stg_injuries", rows, "fail")


def test_warehouse_init_creates_every_declared_table(spark, tmp_path):
    from boxscore.sources.warehouse import Warehouse

    wh = Warehouse(spark, str(tmp_path / "wh"))
    names = wh.init_all()
    assert names == sorted(schemas.WAREHOUSE)
    for name in names:
        df = wh.read(name)
        assert df.count() == 0
        assert [f.dataType for f in df.schema.fields] == [f.dataType for f in schemas.WAREHOUSE[name].schema.fields]


def test_fantasy_points_scoring(spark):
    from boxscore.plans.rollups import fantasy_points_column

    # 250 pass yards, 2 pass TDs, 1 interception, 30 rush yards, 1 rush TD,
    # 4 receptions for 41 yards, 1 fumble: 10 + 8 - 2 + 3 + 6 + 4 + 4.1 - 2.
    df = spark.createDataFrame(
        [(250, 2, 1, 30, 1, 4, 41, 0, 1)],
        "pass_yards int, pass_tds int, interception int, rush_yards int, rush_tds int, "
        "receptions int, rec_yards int, rec_tds int, fumbles int",
    )
    got = df.select(fantasy_points_column().alias("p")).first()["p"]
    assert got == decimal.Decimal("31.10")
