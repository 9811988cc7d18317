"""Keyed merges (upserts) and appends on warehouse tables, as DataFrame plans.

Plain Parquet has no ``MERGE``; a merge here is a pure function from the
current table and a batch of source rows to the next version of the table.
Each result carries an ``_action`` column ('insert', 'update' or NULL for an
untouched row) so the writer can count rows while writing
(``DataFrame.observe``) instead of running extra jobs.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxscore.schemas import TableSpec

ACTION = "_action"


def run_time(ts: datetime | None = None) -> datetime:
    """The run time as an aware UTC datetime (now, to the second, by default)."""
    if ts is None:
        ts = datetime.now(timezone.utc).replace(microsecond=0)
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return ts.astimezone(timezone.utc)


def ts_sql(ts: datetime) -> str:
    """``ts`` as a SQL TIMESTAMP expression (an instant; independent of the
    session time zone)."""
    micros = int(ts.timestamp()) * 1_000_000 + ts.microsecond
    return f"timestamp_micros({micros})"


def ts_ntz_sql(ts: datetime) -> str:
    """``ts`` as a SQL TIMESTAMP_NTZ expression holding its UTC wall-clock time."""
    text = ts.astimezone(timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
    return f"to_timestamp_ntz('{text}')"


def ts_literal(ts: datetime) -> Column:
    """``ts`` as a TIMESTAMP column literal."""
    return F.expr(ts_sql(ts))


def _sql_literal(value: object) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    return str(value)


def _merge_join(t: DataFrame, s: DataFrame, key: list[str], broadcast_limit: int | None) -> DataFrame:
    """Target rows (``t__*``) beside their source rows (``s__*``), plus
    source rows with no target row.

    Normally one full outer join (both sides shuffled on the key).  When
    ``broadcast_limit`` is given and a count shows the source within it, the
    source is broadcast instead: every target row is left-joined to it where
    it lies (the target is never shuffled), and source rows no target row
    matched are added from the small matched-key set.
    """
    cond = None
    for k in key:
        eq = t[f"t__{k}"] == s[f"s__{k}"]
        cond = eq if cond is None else cond & eq
    if broadcast_limit is None or s.limit(broadcast_limit + 1).count() > broadcast_limit:
        return t.join(s, cond, "full")
    kept = t.join(F.broadcast(s), cond, "left")
    matched = kept.where("s__in").select(*[F.col(f"s__{k}") for k in key]).distinct()
    new = s.join(matched, [f"s__{k}" for k in key], "left_anti")
    t_nulls = [F.lit(None).cast(f.dataType).alias(f.name) for f in t.schema.fields]
    return kept.unionByName(new.select(*t_nulls, *s.columns))


def keyed_merge(target: DataFrame, source: DataFrame, spec: TableSpec,
                updates: dict[str, str], ts: datetime,
                inserts: dict[str, str] | None = None,
                broadcast_limit: int | None = None) -> DataFrame:
    """Merge ``source`` (one row per key) into ``target`` on ``spec.key``.

    * A matched key takes the ``updates`` values (SQL expressions over the
      source columns, which are visible under their own names), NULL
      included, and ``updated_at`` = ``ts``; every other column keeps its
      stored value.
    * A new key is inserted with the ``updates`` values, ``inserts`` for other
      columns (defaults otherwise) and ``created_at`` = ``updated_at`` = ts.
    * Target rows without a source row are unchanged.

    One full outer join on the key, or, for a source a count shows to be
    within ``broadcast_limit`` rows, a broadcast join that leaves the target
    unshuffled.  Each side carries a presence marker so a NULL attribute is
    never mistaken for an absent row.  The output columns are built as SQL
    text, so the plan reaches the JVM in a few calls.
    """
    key = list(spec.key)
    inserts = inserts or {}
    stamp = ts_sql(ts)
    s = source.selectExpr(*[f"`{c}` AS `s__{c}`" for c in source.columns], "true AS s__in")
    t = target.selectExpr(*[f"`{c}` AS `t__{c}`" for c in target.columns], "true AS t__in")
    joined = _merge_join(t, s, key, broadcast_limit)
    # Source columns under their plain names, for the ``updates`` expressions.
    plain = joined.selectExpr("*", *[f"`s__{c}` AS `{c}`" for c in source.columns])
    in_s, in_t = "coalesce(s__in, false)", "coalesce(t__in, false)"
    target_cols = set(target.columns)
    exprs = []
    for c in spec.columns:
        name, typ = c.name, c.dtype.simpleString()
        old = f"`t__{name}`" if name in target_cols else f"CAST(NULL AS {typ})"
        if name in key:
            v = f"coalesce(`s__{name}`, `t__{name}`)"
        elif name == "created_at":
            v = f"CASE WHEN {in_t} THEN {old} ELSE {stamp} END"
        elif name == "updated_at":
            v = f"CASE WHEN {in_s} THEN {stamp} ELSE {old} END"
        elif name in updates:
            v = f"CASE WHEN {in_s} THEN {updates[name]} ELSE {old} END"
        else:
            default = inserts.get(name, _sql_literal(c.default))
            v = f"CASE WHEN {in_t} THEN {old} ELSE {default} END"
        exprs.append(f"CAST({v} AS {typ}) AS `{name}`")
    action = (f"CASE WHEN {in_s} AND {in_t} THEN 'update' WHEN {in_s} THEN 'insert' "
              f"ELSE CAST(NULL AS STRING) END AS {ACTION}")
    return plain.selectExpr(*exprs, action)


def stamped_rows(source: DataFrame, spec: TableSpec, ts: datetime) -> DataFrame:
    """Source rows typed as ``spec`` declares, stamped ``created_at``."""
    stamp = ts_sql(ts)
    return source.selectExpr(
        *[f"CAST({stamp if c.name == 'created_at' else f'`{c.name}`'} AS {c.dtype.simpleString()}) AS `{c.name}`"
          for c in spec.columns])


def append_rows(target: DataFrame, source: DataFrame, spec: TableSpec, ts: datetime) -> DataFrame:
    """Every target row unchanged plus every source row, stamped ``created_at``."""
    old = target.selectExpr(*[f"`{c.name}`" for c in spec.columns], f"CAST(NULL AS STRING) AS {ACTION}")
    return old.unionByName(stamped_rows(source, spec, ts).withColumn(ACTION, F.lit("insert")))


def new_rows_only(target: DataFrame, source: DataFrame, columns: list[str],
                  broadcast_limit: int | None = None) -> DataFrame:
    """Distinct source rows (over ``columns``, NULL equal to NULL) that the
    target does not already hold.

    Null-safe equality is planned as an ordinary equi-join, not a nested
    loop.  Repeated lines collapse in map-side partial aggregates first, so
    a line repeated many times never skews the join.  When ``broadcast_limit``
    is given and a count shows the distinct source within it, the source is
    broadcast against the target where it lies (the target is never
    shuffled) and only the few target lines it matches meet it again.
    Otherwise both sides are shuffled: the target's repetitive lines make small
    files, by which Spark would take it for a table to broadcast.
    """
    distinct_src = source.select(*columns).distinct()

    def cond(a: DataFrame, b: DataFrame):
        out = None
        for c in columns:
            eq = a[c].eqNullSafe(b[c])
            out = eq if out is None else out & eq
        return out

    if broadcast_limit is not None and distinct_src.limit(broadcast_limit + 1).count() <= broadcast_limit:
        held = target.select(*columns)
        small = F.broadcast(distinct_src)
        matched = held.join(small, cond(held, small), "left_semi").distinct()
        return distinct_src.join(matched, cond(distinct_src, matched), "left_anti")
    held = target.select(*columns).distinct().hint("merge")
    return distinct_src.join(held, cond(distinct_src, held), "left_anti")


def insert_new_rows(target: DataFrame, source: DataFrame, spec: TableSpec,
                    columns: list[str], ts: datetime, broadcast_limit: int | None = None) -> DataFrame:
    """Target rows unchanged plus the source rows it does not hold yet."""
    return append_rows(target, new_rows_only(target, source, columns, broadcast_limit), spec, ts)


def merge_summary(df: DataFrame) -> DataFrame:
    """rows, inserted and updated of a merge result, as one row."""
    return df.agg(
        F.count(F.lit(1)).alias("rows_after"),
        F.count(F.when(F.col(ACTION) == "insert", 1)).alias("inserted"),
        F.count(F.when(F.col(ACTION) == "update", 1)).alias("updated"),
    )
