"""Properties over generated play rows (made up for the tests, with NULL
and NaN values, repeated rows and shared keys), and accuracy bounds of the
approximate reports against exact answers."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, StringType, StructField, StructType

from boxscore.operators import analytics, stats
from boxscore.operators.conform import conform_player_game
from boxscore.operators.merge import ACTION, keyed_merge
from boxscore.operators.upserts import fact_updates, upsert_player_games
from boxscore.plans import rollups
from boxscore.schemas import FACT_PLAYER_GAME
from boxscore.sources.tables import FeedTables

IDS = ["P1", "P2", "p1", "P1 ", None]
GAMES = ["G1", "G2", None]
FLAGS = [0.0, 1.0, None, float("nan")]
YARDS = [-5.0, 0.0, 7.0, 31.0, None, float("nan")]
SCHEMA = StructType([
    StructField("game_id", StringType()), StructField("passer_player_id", StringType()),
    StructField("rusher_player_id", StringType()), StructField("receiver_player_id", StringType()),
    *[StructField(c, FloatType()) for c in (
        "pass_attempt", "rush_attempt", "complete_pass", "pass_touchdown", "interception",
        "rush_touchdown", "passing_yards", "receiving_yards", "rushing_yards")],
])

play = st.tuples(
    st.sampled_from(GAMES), st.sampled_from(IDS), st.sampled_from(IDS), st.sampled_from(IDS),
    *[st.sampled_from(FLAGS) for _ in range(6)], *[st.sampled_from(YARDS) for _ in range(3)],
)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def _brute_force(rows):
    """The rollup computed row by row in Python."""
    out = {}
    names = [f.name for f in SCHEMA.fields]

    def num(v):
        return 0.0 if v is None or (isinstance(v, float) and math.isnan(v)) else v

    for r in rows:
        p = dict(zip(names, r))
        if p["game_id"] is None:
            continue
        for role in stats.ROLES:
            if p[role.flag] == 1.0 and p[role.id_column] is not None:
                acc = out.setdefault((p["game_id"], p[role.id_column]), dict.fromkeys(stats.MEASURES, 0.0))
                acc[role.count_as] += 1
                for o, src in role.sums:
                    acc[o] += num(p[src])
    for acc in out.values():
        acc["total_tds"] = acc["pass_tds"] + acc["rush_tds"] + acc["rec_tds"]
    return {k: tuple(int(v[m]) for m in stats.MEASURES) for k, v in out.items()}


@SETTINGS
@given(st.lists(play, max_size=25))
def test_rollup_matches_brute_force_and_join_form(spark, rows):
    plays = spark.createDataFrame(rows + rows[:3], SCHEMA)
    one_pass = stats.player_game_stats(plays)
    got = {(r["game_id"], r["player_id"]): tuple(r[m] for m in stats.MEASURES) for r in one_pass.collect()}
    assert got == _brute_force(rows + rows[:3])
    joined = stats.combine_role_stats(*(stats.role_stats(plays, role) for role in stats.ROLES))
    assert _rows(joined) == _rows(one_pass)


@SETTINGS
@given(st.lists(play, max_size=25))
def test_rollup_does_not_depend_on_partitioning(spark, rows):
    plays = spark.createDataFrame(rows, SCHEMA)
    assert _rows(stats.player_game_stats(plays.repartition(1))) == \
        _rows(stats.player_game_stats(plays.repartition(7)))


@SETTINGS
@given(st.lists(play, max_size=25))
def test_upsert_twice_equals_once_and_keys_stay_unique(spark, rows):
    ts = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    staged = conform_player_game(stats.player_game_stats(spark.createDataFrame(rows, SCHEMA)))
    empty = spark.createDataFrame([], FACT_PLAYER_GAME.schema)
    once = upsert_player_games(empty, staged, ts).drop(ACTION)
    once = spark.createDataFrame(once.collect(), FACT_PLAYER_GAME.schema)
    twice = upsert_player_games(once, staged, ts).drop(ACTION)
    assert _rows(twice) == _rows(once)
    assert once.groupBy("game_id", "player_id").count().where("count > 1").count() == 0


def test_approx_distinct_players_within_five_percent(spark, sf001):
    plays = FeedTables(spark, sf001).plays()
    approx = {r["season"]: r["approx_players"] for r in analytics.approx_distinct_players(plays).collect()}
    ids = plays.select("season", F.explode(F.array("passer_player_id", "rusher_player_id",
                                                   "receiver_player_id")).alias("pid"))
    exact = {r["season"]: r["n"] for r in
             ids.where(F.col("pid").isNotNull()).groupBy("season").agg(F.countDistinct("pid").alias("n")).collect()}
    assert set(approx) >= set(exact)
    for season, n in exact.items():
        assert abs(approx[season] - n) <= 0.05 * n


def test_approx_quantiles_within_rank_bound(spark, sf001):
    out = rollups.approx_yardage_quantiles(spark, sf001).collect()
    plays = FeedTables(spark, sf001).plays().toPandas()
    for r in out:
        season_rows = plays[plays.season == r["season"]]
        if r["kind"] == "pass":
            vals = season_rows[season_rows.complete_pass == 1].passing_yards
        else:
            vals = season_rows[season_rows.rush_attempt == 1].rushing_yards
        vals = sorted(v for v in vals if not math.isnan(v))
        assert len(vals) == r["n"]
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = q * len(vals)
            lo = sum(1 for v in vals if v < got)
            hi = sum(1 for v in vals if v <= got)
            assert lo - 0.01 * len(vals) <= target <= hi + 0.01 * len(vals)


def test_broadcast_merge_equals_full_join_merge(spark, sf001):
    ts = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    tables = FeedTables(spark, sf001)
    staged = conform_player_game(stats.player_game_stats(tables.plays()))
    target = tables.prior("fact_player_game")
    src = staged.select("game_id", "player_id", *[c for c in staged.columns if c not in ("game_id", "player_id")])
    full = keyed_merge(target, src, FACT_PLAYER_GAME, fact_updates(), ts)
    small = keyed_merge(target, src, FACT_PLAYER_GAME, fact_updates(), ts, broadcast_limit=10**6)
    assert _rows(full) == _rows(small)
    plan = small._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_broadcast_new_lines_equal_shuffled_new_lines(spark, odd):
    from boxscore.operators.conform import conform_injuries, enforce_lenient
    from boxscore.operators.merge import new_rows_only
    from boxscore.operators.upserts import INJURY_KEY
    from boxscore.schemas import STG_INJURIES

    tables = FeedTables(spark, odd)
    src = enforce_lenient(conform_injuries(tables.injury_reports()), STG_INJURIES)
    target = tables.prior("fact_player_injury")
    shuffled = new_rows_only(target, src, INJURY_KEY)
    broadcast = new_rows_only(target, src, INJURY_KEY, broadcast_limit=10**6)
    assert _rows(shuffled) == _rows(broadcast)
