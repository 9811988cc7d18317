"""Intermediate tables of one run, written where every executor can read."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from boxscore.sources.paths import join_path, remove_own_dir, shared_work_dir

BATCH_BYTES = 4 << 20


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Send rows to Python workers in batches of about ``BATCH_BYTES``.  Spark
    counts rows by default, and ten thousand long texts can fill an executor."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, min(int(before), BATCH_BYTES) if before.isdigit() else BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(name, before)


class Scratch:
    """Parquet tables under a fresh folder of the session's shared folder.

    Writing a table cuts its lineage: after a lost executor Spark reads the
    files again instead of recomputing what led to them.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = shared_work_dir(spark, name)

    def path(self, name: str) -> str:
        return join_path(self.root, name)

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return the written table."""
        with small_batches(self.spark):
            df.write.parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def free_shuffles(self) -> None:
        """Let Spark delete the shuffle files of written tables now.  It does
        so once their plans are collected, for which a driver with much free
        memory otherwise waits while the disks fill."""
        self.spark.sparkContext._jvm.System.gc()

    def drop(self, name: str) -> None:
        """Delete a table of this run that nothing reads any more."""
        remove_own_dir(self.spark, self.path(name))
