"""Season and career reports over the play feed and the player-game rollup.

All of them are grouped aggregations with partial (map-side) aggregation,
so a player or team that dominates the feed is pre-summed per input split
before the shuffle.  Top-k is a window per (season, stat) over the season
totals whose row limit Spark applies within each task before the shuffle
(a partial WindowGroupLimit), so each task sends at most k rows per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxscore.functions import is_one, nan_to_null
from boxscore.operators.stats import MEASURES

LEADER_STATS = ("pass_yards", "rushing_yards", "rec_yards", "total_tds")


def season_player_totals(stats_with_season: DataFrame) -> DataFrame:
    """Per (season, player_id): games and the sum of every measure."""
    return stats_with_season.groupBy("season", "player_id").agg(
        F.count(F.lit(1)).alias("games"),
        *[F.sum(m).cast("bigint").alias(m) for m in MEASURES],
    )


def career_player_totals(stats_with_season: DataFrame) -> DataFrame:
    """Per player: distinct seasons, first and last season, games, sums."""
    return stats_with_season.groupBy("player_id").agg(
        F.count_distinct("season").alias("seasons"),
        F.min("season").cast("int").alias("first_season"),
        F.max("season").cast("int").alias("last_season"),
        F.count(F.lit(1)).alias("games"),
        *[F.sum(m).cast("bigint").alias(m) for m in MEASURES],
    )


def season_leaders(season_totals: DataFrame, k: int, stats: tuple[str, ...] = LEADER_STATS) -> DataFrame:
    """Top ``k`` players per season and stat, by total descending then
    player_id ascending; ranks 1..k with no shared ranks."""
    long = season_totals.select(
        "season", "player_id",
        F.explode(F.array(*[
            F.struct(F.lit(s).alias("stat"), F.col(s).cast("bigint").alias("value")) for s in stats
        ])).alias("x"),
    ).select("season", "x.stat", "player_id", "x.value")
    w = Window.partitionBy("season", "stat").orderBy(F.desc("value"), F.asc("player_id"))
    # row_number <= k over a window is planned as a per-partition top-k
    # (WindowGroupLimit) before the window shuffle completes its sort.
    return (
        long.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("season", "stat", F.col("rank").cast("int").alias("rank"), "player_id", "value")
    )


def team_season_offense(plays: DataFrame) -> DataFrame:
    """Per (season, posteam): plays, pass and rush attempts and yards,
    touchdowns, interceptions and fumbles lost."""
    passing = is_one("pass_attempt")
    rushing = is_one("rush_attempt")

    def s(c):
        return F.coalesce(F.sum(c), F.lit(0.0)).cast("bigint")

    return (
        plays.where(F.col("posteam").isNotNull())
        .groupBy("season", F.col("posteam").alias("team"))
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.count(F.when(passing, 1)).alias("pass_attempts"),
            s(F.when(passing, nan_to_null("complete_pass"))).alias("completions"),
            s(F.when(passing, nan_to_null("passing_yards"))).alias("passing_yards"),
            F.count(F.when(rushing, 1)).alias("rush_attempts"),
            s(F.when(rushing, nan_to_null("rushing_yards"))).alias("rushing_yards"),
            (s(nan_to_null("pass_touchdown")) + s(nan_to_null("rush_touchdown"))).alias("touchdowns"),
            s(nan_to_null("interception")).alias("interceptions"),
            s(nan_to_null("fumble_lost")).alias("fumbles_lost"),
        )
    )


def passer_receiver_pairs(plays: DataFrame) -> DataFrame:
    """Per (season, passer, receiver): targets, completions, yards and
    touchdowns on completed passes."""
    caught = is_one("complete_pass")

    def s(c):
        return F.coalesce(F.sum(c), F.lit(0.0)).cast("bigint")

    return (
        plays.where(
            is_one("pass_attempt") & F.col("game_id").isNotNull()
            & F.col("passer_player_id").isNotNull() & F.col("receiver_player_id").isNotNull()
        )
        .groupBy("season", "passer_player_id", "receiver_player_id")
        .agg(
            F.count(F.lit(1)).alias("targets"),
            s(nan_to_null("complete_pass")).alias("completions"),
            s(F.when(caught, nan_to_null("receiving_yards"))).alias("yards"),
            s(F.when(caught, nan_to_null("pass_touchdown"))).alias("touchdowns"),
        )
    )


def approx_distinct_players(plays: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Per season: an estimate of distinct player ids over the three role
    columns and the exact play count.

    One HyperLogLog sketch per role column (``2**lg_config_k`` buckets; 16
    gives a relative standard error near 0.4%) is built as a fixed-size
    partial aggregate, the three are unioned and estimated.  A season's ids
    never meet in one task as raw rows, and the play count comes from the
    same single scan and shuffle.
    """
    k = lg_config_k
    return plays.groupBy("season").agg(
        F.hll_sketch_estimate(
            F.hll_union(
                F.hll_union(
                    F.hll_sketch_agg("passer_player_id", k), F.hll_sketch_agg("rusher_player_id", k)
                ),
                F.hll_sketch_agg("receiver_player_id", k),
            )
        ).cast("double").alias("approx_players"),
        F.count(F.lit(1)).alias("plays"),
    )


def approx_yardage_quantiles(plays: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per season and kind ('pass': completed-pass yards; 'run': rushing
    yards on rushing plays): exact value count and approximate median and
    90th percentile (Greenwald-Khanna sketch, rank error about 1/accuracy).
    """
    values = plays.select(
        "season",
        F.explode(F.array(
            F.struct(F.lit("pass").alias("kind"),
                     F.when(is_one("complete_pass"), nan_to_null("passing_yards")).alias("y")),
            F.struct(F.lit("run").alias("kind"),
                     F.when(is_one("rush_attempt"), nan_to_null("rushing_yards")).alias("y")),
        )).alias("v"),
    ).select("season", "v.kind", F.col("v.y").cast("double").alias("y")).where(F.col("y").isNotNull())
    return values.groupBy("season", "kind").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("y", 0.5, accuracy).cast("double").alias("p50"),
        F.percentile_approx("y", 0.9, accuracy).cast("double").alias("p90"),
    )


def _ratio(num: str, den: str) -> F.Column:
    """num / den as a double, NULL when the denominator is 0."""
    return F.when(F.col(den) > 0, F.col(num).cast("double") / F.col(den))


def player_season_rates(season_totals: DataFrame) -> DataFrame:
    """Efficiency per (season, player_id) from the season totals: completion
    rate, yards per pass attempt, per carry and per reception, and
    touchdowns per game.  A rate whose denominator is 0 is NULL."""
    return season_totals.select(
        "season", "player_id", "games",
        _ratio("completions", "pass_attempts").alias("completion_rate"),
        _ratio("pass_yards", "pass_attempts").alias("yards_per_pass"),
        _ratio("rushing_yards", "rush_attempts").alias("yards_per_carry"),
        _ratio("rec_yards", "receptions").alias("yards_per_reception"),
        _ratio("total_tds", "games").alias("tds_per_game"),
    )


# Plays starting this close to the opponent's goal line (yards) are red-zone plays.
RED_ZONE_YARDS = 20


def red_zone_opportunities(plays: DataFrame, yards: int = RED_ZONE_YARDS) -> DataFrame:
    """Per (season, player_id): pass attempts, rushes and targets on plays
    starting within ``yards`` of the opponent's goal line, and the
    touchdowns scored on them (passer, rusher and receiver each credited as
    in the player-game rollup, targets counting incomplete passes too).

    One struct per credited role and play, grouped once (partial
    aggregation before the shuffle)."""
    close = plays.where(
        F.col("game_id").isNotNull() & (nan_to_null("yardline_100") <= yards)
    )
    passing = is_one("pass_attempt")
    rushing = is_one("rush_attempt")
    ptd = F.coalesce(nan_to_null("pass_touchdown"), F.lit(0.0))
    rtd = F.coalesce(nan_to_null("rush_touchdown"), F.lit(0.0))

    def role(id_col, cond, att, rush, tgt, td):
        return F.when(cond & F.col(id_col).isNotNull(), F.struct(
            F.col(id_col).alias("player_id"), F.lit(att).alias("pass_attempts"),
            F.lit(rush).alias("rushes"), F.lit(tgt).alias("targets"), td.alias("touchdowns"),
        ))

    credited = close.select(
        "season",
        F.inline(F.array(
            role("passer_player_id", passing, 1, 0, 0, ptd),
            role("rusher_player_id", rushing, 0, 1, 0, rtd),
            role("receiver_player_id", passing, 0, 0, 1, ptd),
        )),
    ).where(F.col("player_id").isNotNull())
    return credited.groupBy("season", "player_id").agg(
        F.sum("pass_attempts").cast("bigint").alias("pass_attempts"),
        F.sum("rushes").cast("bigint").alias("rushes"),
        F.sum("targets").cast("bigint").alias("targets"),
        F.sum("touchdowns").cast("bigint").alias("touchdowns"),
    )


def drive_summary(plays: DataFrame) -> DataFrame:
    """Per (game_id, drive): the offense (posteam; the most frequent non-NULL
    one, ties to the smaller), plays, yards gained, touchdowns, giveaways
    (interceptions plus fumbles lost) and the game clock at the drive's first
    and last play.  Rows without a game or drive number are skipped; yards
    and flags skip NULL and NaN.

    Counted per (game, drive, team) first, so the offense is picked from a
    handful of rows per drive; both steps are grouped aggregates with
    map-side partials."""
    def s(c):
        return F.coalesce(F.sum(nan_to_null(c)), F.lit(0.0))

    per_team = (
        plays.where(F.col("game_id").isNotNull() & F.col("drive").isNotNull())
        .groupBy("game_id", "drive", "posteam")
        .agg(
            F.count(F.lit(1)).alias("plays"),
            s("yards_gained").alias("yards"),
            (s("pass_touchdown") + s("rush_touchdown")).alias("touchdowns"),
            (s("interception") + s("fumble_lost")).alias("giveaways"),
            F.max(nan_to_null("game_seconds_remaining")).alias("start_seconds"),
            F.min(nan_to_null("game_seconds_remaining")).alias("end_seconds"),
        )
    )
    # Non-NULL teams first, then the most plays, then the smaller name.
    offense_order = F.struct(F.col("posteam").isNull(), -F.col("plays"), F.col("posteam"))
    return per_team.groupBy("game_id", "drive").agg(
        F.min_by("posteam", offense_order).alias("posteam"),
        F.sum("plays").cast("bigint").alias("plays"),
        F.sum("yards").cast("bigint").alias("yards"),
        F.sum("touchdowns").cast("bigint").alias("touchdowns"),
        F.sum("giveaways").cast("bigint").alias("giveaways"),
        F.max("start_seconds").cast("double").alias("start_seconds"),
        F.min("end_seconds").cast("double").alias("end_seconds"),
    )
