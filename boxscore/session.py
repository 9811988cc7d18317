"""Session settings the jobs are designed for.

On a cluster the session usually comes from ``spark-submit`` and only
:func:`apply_job_settings` is needed; :func:`local_session` builds a
single-machine session for development and tests.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

JOB_SETTINGS = {
    # Re-plan at run time: coalesce small shuffle partitions, split skewed
    # ones, and turn joins into broadcasts once a side is measured small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Size coalesced shuffle partitions by the advisory partition size rather
    # than keeping the default parallelism: fewer, fuller tasks.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Timestamps without zone are wall-clock UTC throughout the warehouse.
    "spark.sql.session.timeZone": "UTC",
    # Landing a season replaces only that season's partitions.
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


# Extra settings for a large cluster reading many terabytes: start every
# shuffle wide and let AQE merge partitions up to the advisory size, read
# input splits of a few hundred megabytes, and treat a shuffle partition as
# skewed (to be split) past a gigabyte.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8192",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1g",
}


def apply_job_settings(spark: SparkSession, cluster: bool = False) -> SparkSession:
    """Apply the job settings (and, with ``cluster``, the large-cluster
    sizing) to a running session."""
    settings = dict(JOB_SETTINGS, **(CLUSTER_SETTINGS if cluster else {}))
    for k, v in settings.items():
        spark.conf.set(k, v)
    return spark


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, app_name: str = "boxscore") -> SparkSession:
    """A local session (no web UI) with the job settings applied."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.default.parallelism", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for k, v in JOB_SETTINGS.items():
        builder = builder.config(k, v)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
