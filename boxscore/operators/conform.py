"""Preparing rows for the typed staging tables.

``conform_*`` fix keys, defaults and number formats; ``enforce_strict`` and
``enforce_lenient`` then fit the rows to a :class:`TableSpec`.  Strict mode
fails the job on any value that does not fit (``raise_error`` inside the
projection, so validation costs no extra pass over the data); lenient mode
cuts text and rounds and clamps numbers instead.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, IntegerType, LongType, ShortType, StringType

from boxscore.functions import full_name, text_to_int_or_zero, text_to_number
from boxscore.functions.columns import number_sql, quoted
from boxscore.schemas import STAGED_MEASURES, TableSpec

log = logging.getLogger(__name__)

INT_RANGES = {
    ByteType: (-128, 127),
    ShortType: (-32768, 32767),
    IntegerType: (-2147483648, 2147483647),
    LongType: (-9223372036854775808, 9223372036854775807),
}

# Input names accepted for a staged measure: the staged name first, then
# aliases.  ``rushing_yards`` is what the rollup emits; mapping it keeps the
# real yards (dropping the alias would stage zeros).
MEASURE_ALIASES = {
    "completions": ("completions", "pass_completions"),
    "rush_yards": ("rush_yards", "rushing_yards"),
}

PLAYER_VERSION_COLUMNS = ["player_id", "first_name", "last_name", "position", "birth_date"]
INJURY_COLUMNS = ["player_id", "season", "week", "injury_type", "status"]


def project_required(df: DataFrame, wanted: list[str]) -> DataFrame:
    """Keep exactly the listed columns; an absent one raises, naming it."""
    missing = [c for c in wanted if c not in set(df.columns)]
    if missing:
        raise KeyError(f"required columns absent: {missing}")
    return df.select(*wanted)


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns; names absent from ``df`` are ignored.  A rename that
    would leave two columns with one name raises instead of producing an
    ambiguous frame."""
    have = list(df.columns)
    applied = {old: new for old, new in mapping.items() if old in have}
    result = [applied.get(c, c) for c in have]
    dupes = sorted({c for c in result if result.count(c) > 1})
    if dupes:
        raise ValueError(f"renaming would duplicate columns {dupes}")
    return df.withColumnsRenamed(applied) if applied else df


def project_available(df: DataFrame, wanted: list[str], warn: bool = False) -> DataFrame:
    """Keep the listed columns that exist, in list order."""
    have = set(df.columns)
    present = [c for c in wanted if c in have]
    if warn:
        for c in wanted:
            if c not in have:
                log.warning("column %s is absent", c)
    return df.select(*present)


def pad_absent(df: DataFrame, wanted: list[str], dtype: str = "string",
               required: tuple[str, ...] = ()) -> DataFrame:
    """Select ``wanted`` in order; an absent column becomes a typed NULL and a
    warning names it.  An absent ``required`` column raises."""
    cols = []
    have = set(df.columns)
    for c in wanted:
        if c in have:
            cols.append(F.col(c))
        elif c in required:
            raise KeyError(f"required column {c} is absent")
        else:
            log.warning("column %s is absent; filled with NULL", c)
            cols.append(F.lit(None).cast(dtype).alias(c))
    return df.select(*cols)


# --------------------------------------------------------------------------
# Players
# --------------------------------------------------------------------------


def player_versions(rosters: DataFrame) -> DataFrame:
    """Distinct (player_id, first_name, last_name, position, birth_date)
    versions with ``full_name`` and the earliest feed position ``src_seq``.

    NULL equals NULL in the grouping and text compares exactly.  The group
    key is the whole version, so a player with many roster lines is spread
    over one group per version, each pre-aggregated on the map side.  Rosters
    without a birth_date column give versions without one.
    """
    columns = [c for c in PLAYER_VERSION_COLUMNS if c != "birth_date" or c in rosters.columns]
    return (
        rosters.groupBy(*columns)
        .agg(F.min("src_seq").alias("src_seq"))
        .select(*columns, full_name("first_name", "last_name").alias("full_name"), "src_seq")
    )


def conform_players(versions: DataFrame) -> DataFrame:
    """Drop versions without a key; NULL names become '' and a NULL position
    'UNK'.  ``full_name`` is not recomputed."""
    return (
        versions.where(F.col("player_id").isNotNull())
        .select(
            F.col("player_id").cast("string").alias("player_id"),
            F.coalesce("first_name", F.lit("")).alias("first_name"),
            F.coalesce("last_name", F.lit("")).alias("last_name"),
            F.coalesce("full_name", F.lit("")).alias("full_name"),
            F.coalesce("position", F.lit("UNK")).alias("position"),
            *(F.col(c) for c in ("birth_date", "src_seq") if c in versions.columns),
        )
    )


def latest_per_key(df: DataFrame, key: list[str], order_col: str) -> DataFrame:
    """Of several rows with one key, keep the one with the largest
    ``order_col`` (the last one staged wins the upsert).

    ``max_by`` over a struct is an ordinary hash aggregate with partial
    aggregation, so a key with many rows is reduced on the map side.
    """
    others = [c for c in df.columns if c not in key]
    packed = F.max_by(F.struct(*[F.col(c) for c in others]), F.col(order_col)).alias("_w")
    return df.groupBy(*key).agg(packed).select(*key, *[F.col(f"_w.{c}").alias(c) for c in others])


# --------------------------------------------------------------------------
# Player games
# --------------------------------------------------------------------------


def conform_player_game(stats: DataFrame, aliases: dict[str, tuple[str, ...]] | None = None,
                        wide: bool = False) -> DataFrame:
    """Two text keys and exactly thirteen integer measures.  With ``wide``
    they stay 64-bit, so that a later check can name one beyond its range.

    Each measure is read from its staged name or an alias; a missing or
    non-numeric value becomes 0 and fractions truncate toward zero.
    ``fumbles`` is 0 unless supplied.  A supplied ``date_key`` passes
    through; every other column is dropped.
    """
    aliases = MEASURE_ALIASES if aliases is None else aliases
    schema = stats.schema
    types = {f.name: f.dataType for f in schema.fields}
    cols: list[Column] = [
        F.col("game_id").cast("string").alias("game_id"),
        F.col("player_id").cast("string").alias("player_id"),
    ]
    for m in STAGED_MEASURES:
        source = next((a for a in aliases.get(m, (m,)) if a in types), None)
        if source is None:
            value = F.lit(0).cast("bigint")
        else:
            value = text_to_int_or_zero(source, types[source])
        cols.append(value.cast("bigint" if wide else "int").alias(m))
    if "date_key" in types:
        cols.append(F.col("date_key").cast("int").alias("date_key"))
    return stats.where(F.col("game_id").isNotNull() & F.col("player_id").isNotNull()).select(*cols)


# --------------------------------------------------------------------------
# Injuries
# --------------------------------------------------------------------------


def injury_fact(reports: DataFrame) -> DataFrame:
    """Project injury lines onto the five fact columns, values unchanged.

    An absent season, week, injury_type or status becomes a NULL text
    column with a warning; an absent player_id raises.
    """
    return pad_absent(reports, INJURY_COLUMNS, "string", required=("player_id",))


def conform_injuries(lines: DataFrame) -> DataFrame:
    """Drop lines without a player; season and week become nullable numbers
    (text that reads as a decimal number gives its value, other text NULL)."""
    types = {f.name: f.dataType for f in lines.schema.fields}
    return lines.where(F.col("player_id").isNotNull()).select(
        F.col("player_id").cast("string").alias("player_id"),
        text_to_number("season", types["season"]).alias("season")
        if "season" in types else F.lit(None).cast("double").alias("season"),
        text_to_number("week", types["week"]).alias("week")
        if "week" in types else F.lit(None).cast("double").alias("week"),
        (F.col("injury_type") if "injury_type" in types else F.lit(None).cast("string")).alias("injury_type"),
        (F.col("status") if "status" in types else F.lit(None).cast("string")).alias("status"),
    )


# --------------------------------------------------------------------------
# Table specs
# --------------------------------------------------------------------------


def _default_sql(c) -> str:
    value = "NULL" if c.default is None else repr(c.default)
    return f"CAST({value} AS {c.dtype.simpleString()}) AS {quoted(c.name)}"


def enforce_strict(df: DataFrame, spec: TableSpec, keep_extra: tuple[str, ...] = ()) -> DataFrame:
    """Type ``df`` as ``spec`` declares, failing the job on any text longer
    than its declared length or any number outside its type's range.

    The error names table, column and value.  Omitted columns take their
    default.  Characters are counted, not bytes.  The check is a
    ``raise_error`` inside the same projection, so it costs no extra pass.
    """
    exprs = []
    types = {f.name: f.dataType for f in df.schema.fields}
    for c in spec.columns:
        if c.name not in types:
            exprs.append(_default_sql(c))
            continue
        q, typ = quoted(c.name), c.dtype.simpleString()
        v = q
        if isinstance(c.dtype, StringType) and c.length is not None:
            msg = f"'{spec.name}.{c.name} longer than {c.length} characters: '"
            v = f"CASE WHEN char_length({q}) > {c.length} THEN raise_error(concat({msg}, {q})) ELSE {q} END"
        elif type(c.dtype) in INT_RANGES:
            lo, hi = INT_RANGES[type(c.dtype)]
            num = number_sql(q, types[c.name])
            msg = f"'{spec.name}.{c.name} out of range: '"
            v = (f"CASE WHEN {num} < {lo} OR {num} > {hi} "
                 f"THEN raise_error(concat({msg}, CAST({q} AS STRING))) ELSE {q} END")
        exprs.append(f"CAST({v} AS {typ}) AS {q}")
    extra = [quoted(c) for c in keep_extra if c in types and c not in spec.names]
    return df.selectExpr(*exprs, *extra)


def enforce_lenient(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Fit ``df`` to ``spec`` without failing: cut long text, round numbers
    (halves away from zero) and clamp them to the type's range.  NULL stays
    NULL in every column (a bare ``least``/``greatest`` would turn NULL into
    a bound)."""
    exprs = []
    types = {f.name: f.dataType for f in df.schema.fields}
    for c in spec.columns:
        if c.name not in types:
            exprs.append(_default_sql(c))
            continue
        q, typ = quoted(c.name), c.dtype.simpleString()
        v = q
        if isinstance(c.dtype, StringType) and c.length is not None:
            v = f"substring({q}, 1, {c.length})"
        elif type(c.dtype) in INT_RANGES:
            lo, hi = INT_RANGES[type(c.dtype)]
            num = f"round({number_sql(q, types[c.name])}, 0)"
            v = f"CASE WHEN {num} IS NULL THEN NULL ELSE least(greatest({num}, {lo}), {hi}) END"
        exprs.append(f"CAST({v} AS {typ}) AS {q}")
    return df.selectExpr(*exprs)


def length_violations(df: DataFrame, table_name: str, limits: dict[str, int]) -> DataFrame:
    """(table_name, column_name, value, length, limit) for every text value
    longer than its limit, one row per offending value and input row.  Each
    row emits only its offending values (most rows emit none), so nothing is
    multiplied before the filter."""
    have = set(df.columns)
    checks = ", ".join(
        f"CASE WHEN char_length({quoted(c)}) > {n} THEN named_struct('column_name', '{c}', "
        f"'value', CAST({quoted(c)} AS STRING), 'length', char_length({quoted(c)}), 'limit', {n}) END"
        for c, n in limits.items() if c in have
    )
    return (
        df.selectExpr(f"explode(array_compact(array({checks}))) AS v")
        .selectExpr(f"'{table_name}' AS table_name", "v.column_name", "v.value", "v.length", "v.limit")
    )
