"""Per-game player statistics maintained continuously as play files arrive.

Structured Streaming reads new play files from a landing folder.  Each
micro-batch is rolled up with the same one-pass operator as the batch job
and written as its own partial result under ``batch_id=<N>``; the running
result is the sum of all partials per (game_id, player_id).

Why partials instead of streaming state: the state would hold every key ever
seen, and rewriting a whole result table per batch costs O(table).  A
partial costs O(batch), and sums compose.  Exactly once: the file source
records which files form batch N in the checkpoint, so a batch replayed
after a failure reads the same files and overwrites its own partial folder
with the same rows; a batch is never counted twice or skipped.
:func:`compact` folds the partials written so far into a base table that
records the last batch it covers, so reads stay cheap as batches pile up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from boxscore import schemas
from boxscore.operators.stats import MEASURES, PLAYER_GAME_SCHEMA, player_game_stats
from boxscore.sources.paths import join_path, list_children, path_exists

BATCH_COL = "batch_id"


def _write_partial(partials_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (
            player_game_stats(batch)
            .write.mode("overwrite")
            .parquet(join_path(partials_dir, f"{BATCH_COL}={int(batch_id)}"))
        )

    return write


def start(spark: SparkSession, source_dir: str, result_dir: str, checkpoint_dir: str,
          schema: StructType = schemas.PLAYS, files_per_batch: int | None = None,
          available_now: bool = True, glob: str | None = None) -> StreamingQuery:
    """Start the stream over the play files in ``source_dir``.

    With ``available_now`` the query processes what is there (in as many
    batches as ``files_per_batch`` makes) and stops; otherwise it keeps
    polling.  Restart with the same ``checkpoint_dir`` to resume.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    plays = reader.parquet(source_dir)
    writer = (
        plays.writeStream.foreachBatch(_write_partial(join_path(result_dir, "partials")))
        .option("checkpointLocation", checkpoint_dir)
        .queryName(f"player_game_stats_{abs(hash(result_dir)) % 10**8}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _complete_batches(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    out = []
    for child in list_children(spark, folder):
        if child.startswith(prefix) and child[len(prefix):].isdigit():
            if path_exists(spark, join_path(folder, child, "_SUCCESS")):
                out.append(int(child[len(prefix):]))
    return sorted(out)


def _latest_base(spark: SparkSession, result_dir: str) -> int | None:
    """The highest batch id a complete compacted base covers, if any."""
    covered = _complete_batches(spark, join_path(result_dir, "base"), "upto=")
    return covered[-1] if covered else None


def _sum_by_key(rows: DataFrame) -> DataFrame:
    return rows.groupBy("game_id", "player_id").agg(*[F.sum(m).cast("bigint").alias(m) for m in MEASURES])


def _current_rows(spark: SparkSession, result_dir: str, upto: int | None = None) -> DataFrame | None:
    """Rows whose per-key sum is the result: the newest compacted base plus
    every partial after the batch it covers (and up to ``upto``)."""
    parts = []
    base_n = _latest_base(spark, result_dir)
    if base_n is not None:
        parts.append(spark.read.schema(PLAYER_GAME_SCHEMA).parquet(join_path(result_dir, "base", f"upto={base_n}")))
    partials = join_path(result_dir, "partials")
    if path_exists(spark, partials):
        p = spark.read.parquet(partials)
        if base_n is not None:
            p = p.where(F.col(BATCH_COL) > base_n)
        if upto is not None:
            p = p.where(F.col(BATCH_COL) <= upto)
        parts.append(p.drop(BATCH_COL).select(*PLAYER_GAME_SCHEMA.fieldNames()))
    if not parts:
        return None
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows


def running_totals(spark: SparkSession, result_dir: str) -> DataFrame:
    """The current result: the compacted base plus the partials written since,
    summed per (game_id, player_id)."""
    rows = _current_rows(spark, result_dir)
    if rows is None:
        return spark.createDataFrame([], PLAYER_GAME_SCHEMA)
    return _sum_by_key(rows)


def compact(spark: SparkSession, result_dir: str) -> int | None:
    """Fold every fully written partial into a new compacted base
    (``base/upto=<N>``), so reads no longer grow with the number of batches.

    Safe while the stream runs and across replays: the base records the last
    batch it covers, readers add only later partials, and a replayed batch
    rewrites its partial with the same rows.  Nothing is deleted.  Returns
    the batch covered, or None when there is nothing to fold.
    """
    written = _complete_batches(spark, join_path(result_dir, "partials"), f"{BATCH_COL}=")
    base_n = _latest_base(spark, result_dir)
    if not written or (base_n is not None and written[-1] <= base_n):
        return base_n
    upto = written[-1]
    rows = _current_rows(spark, result_dir, upto=upto)
    _sum_by_key(rows).write.mode("overwrite").parquet(join_path(result_dir, "base", f"upto={upto}"))
    return upto


def run_to_completion(spark: SparkSession, source_dir: str, result_dir: str, checkpoint_dir: str,
                      **kwargs) -> DataFrame:
    """Process every file now in ``source_dir`` and return the running result."""
    q = start(spark, source_dir, result_dir, checkpoint_dir, available_now=True, **kwargs)
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return running_totals(spark, result_dir)
