"""Streams over play and injury files arriving in several drops, stopped and
restarted: the final result equals the batch job, with nothing counted twice
even when the last batch is replayed."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from boxscore.operators import stats
from boxscore.sources.tables import FeedTables
from boxscore.streaming import player_game as pg_stream


def _drop_files(df, folder: str, key: str, values) -> None:
    """Write one Parquet file per value of ``key`` into ``folder``, in order."""
    for v in values:
        df.where(F.col(key) == v).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"drop_{v}"))


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_play_stream_restarts_without_loss_or_double_count(spark, sf001, tmp_path):
    plays = FeedTables(spark, sf001).plays()
    src, out, ck = (str(tmp_path / n) for n in ("src", "out", "ck"))
    os.makedirs(src)
    seasons = sorted(r[0] for r in plays.select("season").distinct().collect())
    first, rest = seasons[:3], seasons[3:]
    _drop_files(plays, src, "season", first)
    pg_stream.run_to_completion(spark, src + "/*", out, ck, files_per_batch=1)
    partial = pg_stream.running_totals(spark, out)
    expected_partial = stats.player_game_stats(plays.where(F.col("season").isin(first)))
    assert _rows(partial) == _rows(expected_partial)

    # Forget that the last batch was committed: the restart replays it.
    commits = os.path.join(ck, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    _drop_files(plays, src, "season", rest)
    final = pg_stream.run_to_completion(spark, src + "/*", out, ck, files_per_batch=2)
    assert _rows(final) == _rows(stats.player_game_stats(plays))


def test_compaction_keeps_the_running_result(spark, sf001, tmp_path):
    plays = FeedTables(spark, sf001).plays()
    src, out, ck = (str(tmp_path / n) for n in ("src", "out", "ck"))
    os.makedirs(src)
    seasons = sorted(r[0] for r in plays.select("season").distinct().collect())
    _drop_files(plays, src, "season", seasons[:2])
    pg_stream.run_to_completion(spark, src + "/*", out, ck, files_per_batch=1)
    covered = pg_stream.compact(spark, out)
    assert covered is not None
    assert pg_stream.compact(spark, out) == covered
    _drop_files(plays, src, "season", seasons[2:])
    final = pg_stream.run_to_completion(spark, src + "/*", out, ck, files_per_batch=3)
    assert _rows(final) == _rows(stats.player_game_stats(plays))
    pg_stream.compact(spark, out)
    assert _rows(pg_stream.running_totals(spark, out)) == _rows(stats.player_game_stats(plays))
