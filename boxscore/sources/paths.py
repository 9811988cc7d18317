"""File-system helpers that work on any Hadoop-compatible store.

Paths go through the session's Hadoop ``FileSystem`` so the same code runs
against a local folder, HDFS or an object store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def join_path(*parts: str) -> str:
    head, *rest = parts
    out = head.rstrip("/")
    for p in rest:
        out = f"{out}/{p.strip('/')}"
    return out


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is absent)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath)]


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file (used as a commit marker)."""
    fs, hpath = _fs_and_path(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def shared_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's outputs under the cluster's shared
    checkpoint folder (``spark.checkpoint.dir``), or, when the session names
    none, under its table warehouse folder (``spark.sql.warehouse.dir``).
    Only a single-machine session may leave both at their defaults.

    Executors on every node can read and write there, unlike a
    machine-local temporary folder.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not root:
        root = join_path(spark.conf.get("spark.sql.warehouse.dir"), "boxscore-work")
    return join_path(root, f"{name}-{uuid.uuid4().hex[:12]}")


def rename(spark: SparkSession, src: str, dest: str) -> None:
    """Move ``src`` to ``dest`` (creating ``dest``'s parent)."""
    fs, s = _fs_and_path(spark, src)
    _, d = _fs_and_path(spark, dest)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dest}")


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder this run created (never a caller's path)."""
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())
