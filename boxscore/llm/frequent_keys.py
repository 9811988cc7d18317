"""Joins in which a few keys may hold much of the table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARE = 1000


def join_by_frequency(rows: DataFrame, facts: DataFrame, key: str, count: str) -> DataFrame:
    """``rows`` joined with ``facts``, which has one row for each key, and in
    ``count`` how many rows of ``rows`` have it.

    Keys on more than a thousandth of the rows, so fewer than a thousand keys,
    are sent to every task; only the others are shuffled.  Rows whose key
    ``facts`` lacks are left out.
    """
    total = facts.agg(F.sum(count)).first()[0] or 0
    often = F.broadcast(facts.where(F.col(count) * SHARE > total).drop(count))
    rest = facts.where(F.col(count) * SHARE <= total).drop(count)
    return rows.join(often, key).unionByName(rows.join(often.select(key), key, "left_anti").join(rest, key))
