"""The warehouse: one Parquet table per spec, rewritten as numbered versions.

Plain Parquet has no row-level update, and overwriting a path that the same
plan reads destroys the data the plan is still reading.  So every write of a
table goes to a new version folder ``<root>/<table>/v<NNNNNNNN>``, and a
version counts only once its ``_SUCCESS`` marker exists.  Readers always use
the newest complete version; an interrupted write leaves an incomplete folder
that is ignored (the next write takes a higher number).  This assumes one
writer per table at a time.

A table whose spec names a ``partition_of`` function (of the key) keeps a
version series per partition: ``<root>/<table>/part=<p>/v<N>``.  A merge
then reads and rewrites only the partitions its source rows map to (a
season's load touches one season of the player-game fact); the rest stay
as they are.  Rows that change nothing stored are appended: their files join
the newest version of their partition.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from boxscore.operators.lookups import clustered_layout
from boxscore.schemas import WAREHOUSE, TableSpec
from boxscore.sources.paths import join_path, list_children, path_exists, remove_own_dir, rename, write_marker

_PREFIX = "v"
_PART = "part"
ACTION = "_action"


def _observed(observation: Observation) -> Callable[[str], int]:
    """A written table's counts by name.  Spark leaves the observation out of
    a plan that it finds to be empty, which then has no result to read."""
    try:
        counts = observation.get
    except Py4JJavaError:
        counts = {}
    return lambda name: int(counts.get(name) or 0)


class Warehouse:
    """Versioned tables under ``root``.

    ``bases`` gives, per table, the rows the table starts from until its
    first write (an earlier load's state kept elsewhere); they are read in
    place, not copied.  A declared table with neither versions nor base reads
    as empty with its declared types.
    """

    def __init__(self, spark: SparkSession, root: str, bases: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self.bases = dict(bases or {})

    # -- layout -------------------------------------------------------------
    def _table_dir(self, name: str) -> str:
        return join_path(self.root, name)

    @staticmethod
    def _partitioned(name: str) -> bool:
        spec = WAREHOUSE.get(name)
        return spec is not None and spec.partition_of is not None

    def _versions_in(self, folder: str) -> list[int]:
        out = []
        for child in list_children(self.spark, folder):
            if child.startswith(_PREFIX) and child[1:].isdigit():
                if path_exists(self.spark, join_path(folder, child, "_SUCCESS")):
                    out.append(int(child[1:]))
        return sorted(out)

    def _next_version(self, folder: str) -> int:
        """One above every version folder present, complete or not, so a new
        write never lands on the leftovers of an interrupted one."""
        nums = [int(c[1:]) for c in list_children(self.spark, folder)
                if c.startswith(_PREFIX) and c[1:].isdigit()]
        return max(nums, default=0) + 1

    def versions(self, name: str) -> list[int]:
        """Complete versions of an unpartitioned table, oldest first."""
        return self._versions_in(self._table_dir(name))

    def _partition_dirs(self, name: str) -> dict[str, str]:
        base = self._table_dir(name)
        return {c.split("=", 1)[1]: join_path(base, c)
                for c in list_children(self.spark, base) if c.startswith(f"{_PART}=")}

    def _latest_partition_paths(self, name: str, only: set[str] | None = None) -> dict[str, tuple[str, int]]:
        out = {}
        for p, folder in self._partition_dirs(name).items():
            if only is not None and p not in only:
                continue
            vs = self._versions_in(folder)
            if vs:
                out[p] = (join_path(folder, f"{_PREFIX}{vs[-1]:08d}"), vs[-1])
        return out

    def _version_dir(self, name: str, version: int) -> str:
        return join_path(self._table_dir(name), f"{_PREFIX}{version:08d}")

    def exists(self, name: str) -> bool:
        if self._partitioned(name):
            return bool(self._latest_partition_paths(name))
        return bool(self.versions(name))

    # -- reads ----------------------------------------------------------------
    def _schema_of(self, name: str, schema: StructType | None) -> StructType | None:
        spec = WAREHOUSE.get(name)
        return schema or (spec.schema if spec is not None else None)

    def read(self, name: str, version: int | None = None, schema: StructType | None = None) -> DataFrame:
        """The newest complete version (or ``version``).  Declared tables are
        read with their declared schema, so a version written with no rows
        (no data files) still reads, as an empty table."""
        schema = self._schema_of(name, schema)
        if self._partitioned(name):
            paths = [p for p, _ in self._latest_partition_paths(name).values()]
            if not paths:
                return self._start_of(name, schema)
            return self.spark.read.schema(schema).parquet(*paths)
        vs = self.versions(name)
        if not vs and version is None:
            return self._start_of(name, schema)
        if not vs:
            raise FileNotFoundError(f"warehouse table {name} has no complete version")
        v = vs[-1] if version is None else version
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(self._version_dir(name, v))

    def _start_of(self, name: str, schema: StructType | None) -> DataFrame:
        if name in self.bases:
            return self.bases[name]
        if schema is not None:
            return self.spark.createDataFrame([], schema)
        raise FileNotFoundError(f"warehouse table {name} has no complete version")

    def read_partitions(self, name: str, parts: set[str]) -> DataFrame:
        """Only the rows of the given partitions (of a partitioned table)."""
        schema = self._schema_of(name, None)
        paths = [p for p, _ in self._latest_partition_paths(name, parts).values()]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    # -- writes ---------------------------------------------------------------
    def write(self, name: str, df: DataFrame, sort_by: tuple[str, ...] = ()) -> DataFrame:
        """Write ``df`` as the next version of ``name`` (all of it) and return
        it read back.  ``df`` may be derived from the current version: that
        one is never touched, so a failed write loses nothing.  Each file of a
        partitioned table covers a range of ``sort_by``, in order."""
        if self._partitioned(name):
            self._write_partitions(name, df, replace_all=True, sort_by=sort_by)
            return self.read(name)
        v = self._next_version(self._table_dir(name))
        df.write.mode("errorifexists").parquet(self._version_dir(name, v))
        spec = WAREHOUSE.get(name)
        return self.read(name, v, None if spec is not None and spec.names == df.columns else df.schema)

    def _stage(self, name: str, df: DataFrame, sort_by: tuple[str, ...] = ()) -> tuple[str, set[str]]:
        """Write ``df``, split by the table's partition function, into a new
        folder beside the table; that folder and the partitions in it."""
        stage = join_path(self._table_dir(name), f"_stage-{uuid.uuid4().hex[:12]}")
        parts = df.withColumn("_part", WAREHOUSE[name].partition_of())
        if sort_by:  # each file covers a narrow range, so filtered reads skip most
            parts = clustered_layout(parts, ["_part", *sort_by])
        else:  # rows of one partition meet in files of the advisory size
            parts = parts.hint("rebalance", "_part")
        parts.write.mode("errorifexists").partitionBy("_part").parquet(stage)
        return stage, {c.split("=", 1)[1] for c in list_children(self.spark, stage) if c.startswith("_part=")}

    def _write_partitions(self, name: str, df: DataFrame, replace_all: bool,
                          sort_by: tuple[str, ...] = ()) -> set[str]:
        """Write ``df`` split by the table's partition function, as the next
        version of each partition it has rows for.  With ``replace_all``,
        partitions it has no rows for get an empty next version.

        One job writes every partition into a staging folder; each partition
        folder is then moved to its next version and marked complete.
        """
        spec = WAREHOUSE[name]
        stage, written = self._stage(name, df, sort_by)
        current = self._latest_partition_paths(name)
        targets = set(written) | (set(current) if replace_all else set())
        for p in sorted(targets):
            folder = join_path(self._table_dir(name), f"{_PART}={p}")
            dest = join_path(folder, f"{_PREFIX}{self._next_version(folder):08d}")
            if p in written:
                rename(self.spark, join_path(stage, f"_part={p}"), dest)
                write_marker(self.spark, join_path(dest, "_SUCCESS"))
            else:
                self.spark.createDataFrame([], spec.schema).write.mode("errorifexists").parquet(dest)
        remove_own_dir(self.spark, stage)
        return written

    @staticmethod
    def _observe(merged: DataFrame, action_col: str) -> tuple[DataFrame, Observation]:
        obs = Observation(f"merge_{uuid.uuid4().hex[:12]}")
        observed = merged.observe(
            obs,
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col(action_col) == "insert", 1)).alias("inserted"),
            F.count(F.when(F.col(action_col) == "update", 1)).alias("updated"),
        )
        return observed.drop(action_col), obs

    def write_merge(self, name: str, merged: DataFrame, action_col: str = ACTION) -> dict[str, int]:
        """Write a whole-table merge result (with its ``action_col``) as the
        next version; rows_after, inserted and updated, counted while
        writing."""
        observed, obs = self._observe(merged, action_col)
        self.write(name, observed)
        m = _observed(obs)
        return {"rows_after": m("rows"), "inserted": m("inserted"), "updated": m("updated")}

    def merge(self, name: str, source: DataFrame,
              merge_fn: Callable[[DataFrame, DataFrame], DataFrame]) -> dict[str, int]:
        """Apply ``merge_fn(target, source)`` and write the result.

        For a partitioned table that already has versions, only the
        partitions the source maps to are read, merged and rewritten; the
        (small) set of touched partition names is the only thing collected.
        Otherwise the whole table is merged and written.
        """
        if not self._partitioned(name) or not self.exists(name):
            return self.write_merge(name, merge_fn(self.read(name), source))
        spec = WAREHOUSE[name]
        touched = {r[0] for r in source.select(spec.partition_of().alias("p")).distinct().collect()}
        if not touched:  # no source rows: nothing to write
            return {"rows_after": self.read(name).count(), "inserted": 0, "updated": 0}
        target = self.read_partitions(name, touched)
        observed, obs = self._observe(merge_fn(target, source), ACTION)
        self._write_partitions(name, observed, replace_all=False)
        m = _observed(obs)
        untouched = [p for q, (p, _) in self._latest_partition_paths(name).items() if q not in touched]
        others = self.spark.read.schema(spec.schema).parquet(*untouched).count() if untouched else 0
        return {"rows_after": m("rows") + others, "inserted": m("inserted"), "updated": m("updated")}

    def append(self, name: str, rows: DataFrame) -> dict[str, int]:
        """Add ``rows`` to a partitioned table as new files beside those it
        has, which are neither read nor written; rows_after, inserted and
        updated (none).

        ``rows`` may be derived from the table.  Only the first write of a
        table that started from rows kept elsewhere stores these too.  If it
        stops while files are being moved in, some rows are there already:
        adding what is still missing then completes it.
        """
        obs = Observation(f"append_{uuid.uuid4().hex[:12]}")
        added = rows.observe(obs, F.count(F.lit(1)).alias("rows"))
        if not self.exists(name):
            self.write(name, self.read(name).unionByName(added))
        else:
            stage, written = self._stage(name, added)
            newest = self._latest_partition_paths(name, written)
            for p in sorted(written):
                source = join_path(stage, f"_part={p}")
                if p not in newest:
                    folder = join_path(self._table_dir(name), f"{_PART}={p}")
                    newest[p] = (join_path(folder, f"{_PREFIX}{self._next_version(folder):08d}"), 0)
                    rename(self.spark, source, newest[p][0])
                    write_marker(self.spark, join_path(newest[p][0], "_SUCCESS"))
                    continue
                for file in list_children(self.spark, source):
                    rename(self.spark, join_path(source, file), join_path(newest[p][0], file))
            remove_own_dir(self.spark, stage)
        return {"rows_after": self.read(name).count(), "inserted": _observed(obs)("rows"), "updated": 0}

    def read_matching(self, name: str, source: DataFrame) -> DataFrame:
        """Only the partitions of a partitioned table that rows of ``source``
        belong to (the small set of their names is collected)."""
        if not self.exists(name):
            return self.read(name)
        parts = source.select(WAREHOUSE[name].partition_of().alias("p")).distinct().collect()
        return self.read_partitions(name, {r.p for r in parts})

    def write_staging(self, name: str, df: DataFrame, if_exists: str = "replace") -> int:
        """Write a staging table: ``replace`` its contents, ``append`` to
        them, or ``fail`` if it already has rows written.  Returns the rows
        written by this call (counted while writing)."""
        if if_exists == "fail" and self.exists(name):
            raise FileExistsError(f"staging table {name} already exists")
        if if_exists == "append" and self.exists(name):
            obs = Observation(f"append_{uuid.uuid4().hex[:12]}")
            added = df.observe(obs, F.count(F.lit(1)).alias("rows"))
            self.write(name, self.read(name).unionByName(added, allowMissingColumns=True))
            return _observed(obs)("rows")
        if if_exists not in ("replace", "append", "fail"):
            raise ValueError(f"unknown if_exists {if_exists!r}")
        return self.write_counted(name, df)

    def write_counted(self, name: str, df: DataFrame) -> int:
        """Write ``df`` as the next version and return its row count, counted
        while writing."""
        obs = Observation(f"write_{uuid.uuid4().hex[:12]}")
        self.write(name, df.observe(obs, F.count(F.lit(1)).alias("rows")))
        return _observed(obs)("rows")

    def init_table(self, spec: TableSpec) -> DataFrame:
        """Create the table empty, with its declared types, unless it exists."""
        if self.exists(spec.name):
            return self.read(spec.name)
        if self._partitioned(spec.name):
            folder = join_path(self._table_dir(spec.name), f"{_PART}=none", f"{_PREFIX}{1:08d}")
            self.spark.createDataFrame([], spec.schema).write.mode("errorifexists").parquet(folder)
            return self.read(spec.name)
        return self.write(spec.name, self.spark.createDataFrame([], spec.schema))

    def reset(self) -> None:
        """Leave every declared table, and any other table found here, without
        rows.  Each gets an empty next version, so readers of an earlier one
        are not disturbed; rows that the table started from no longer count."""
        for name in list_children(self.spark, self.root):
            if name not in WAREHOUSE and self.exists(name):
                self.write(name, self.read(name).limit(0))
        self.bases.clear()
        for name, spec in WAREHOUSE.items():
            if self.exists(name):
                self.write(name, self.spark.createDataFrame([], spec.schema))
            else:
                self.init_table(spec)

    def init_all(self) -> list[str]:
        """Create every declared warehouse table that does not exist yet and
        return the table names (the warehouse's table list)."""
        for spec in WAREHOUSE.values():
            self.init_table(spec)
        return sorted(WAREHOUSE)
