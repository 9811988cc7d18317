"""Column expressions shared by the operators.

Every helper returns a built-in Spark ``Column`` so that it stays inside
whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

# A decimal number as written in the feeds: optional sign, digits with an
# optional fraction (or a bare fraction), optional exponent.  Spark's own cast
# also accepts suffixes such as '1d' or '2f'; those count as junk here.
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

_NULL_DOUBLE = "CAST(NULL AS DOUBLE)"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; every other value passes through."""
    c = col_of(c)
    return F.nanvl(c, F.lit(None).cast("double"))



def is_one(c: str | Column) -> Column:
    """True only when a flag equals 1; NULL, NaN and other values are false."""
    return F.coalesce(col_of(c) == 1, F.lit(False))


def number_sql(col_sql: str, source_type: DataType | None = None) -> str:
    """SQL for: the value as a double when the text, surrounding blanks
    ignored, reads as a decimal number; otherwise (NaN included) NULL.
    Numeric input is cast directly, NaN turned into NULL.

    SQL text goes to the JVM in one call; ``try_cast`` keeps ANSI mode from
    raising on text the pattern lets through but a double cannot hold."""
    if source_type is not None and not isinstance(source_type, StringType):
        return f"nanvl(CAST({col_sql} AS DOUBLE), {_NULL_DOUBLE})"
    text = f"trim(CAST({col_sql} AS STRING))"
    parsed = f"CASE WHEN {text} RLIKE '{DECIMAL_TEXT}' THEN try_cast({text} AS DOUBLE) END"
    return f"nanvl({parsed}, {_NULL_DOUBLE})"


def int_or_zero_sql(col_sql: str, source_type: DataType | None = None) -> str:
    """SQL for: junk and missing values become 0, fractions truncate toward
    zero (a bigint)."""
    return f"coalesce(CAST({number_sql(col_sql, source_type)} AS BIGINT), CAST(0 AS BIGINT))"


def text_to_number(name: str, source_type: DataType | None = None) -> Column:
    """Column ``name`` read as a nullable number (see :func:`number_sql`)."""
    return F.expr(number_sql(quoted(name), source_type))


def text_to_int_or_zero(name: str, source_type: DataType | None = None) -> Column:
    """Column ``name`` read as a whole number, 0 for junk or missing."""
    return F.expr(int_or_zero_sql(quoted(name), source_type))


def full_name(first: str | Column, last: str | Column) -> Column:
    """``first + ' ' + last``; NULL when either part is NULL, no trimming."""
    return F.concat(col_of(first), F.lit(" "), col_of(last))


def date_to_key(d: str | Column) -> Column:
    """A date as the integer ``YYYYMMDD``."""
    d = col_of(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def key_to_date(k: str | Column) -> Column:
    """Integer ``YYYYMMDD`` back to a date; an invalid key gives NULL."""
    k = col_of(k)
    return F.try_to_date(k.cast("string"), "yyyyMMdd")
