"""Shared fixtures: one local Spark session, the test-data folders and a
DuckDB comparison helper."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd
import pytest

from boxscore.session import local_session

FEED_TABLES = [
    "plays", "schedules", "rosters", "injury_reports", "teams", "drives",
    "prior_players", "prior_player_games", "prior_injuries", "prior_run_state",
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    ck = tmp_path_factory.mktemp("checkpoint")
    session = local_session(cores=4, shuffle_partitions=8, checkpoint_dir=str(ck))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def tiny(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    """Nulls, repeated rows and repeated keys: beside the scale folders."""
    return os.path.join(data_root, "odd")


@pytest.fixture
def work_dir(tmp_path) -> str:
    return str(tmp_path / "work")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    try:
        import numpy as np
        if isinstance(v, np.ndarray):
            return tuple(_norm(x) for x in v.tolist())
        if isinstance(v, np.generic):
            v = v.item()
    except ImportError:
        pass
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return int(v) if v == int(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == int(v) else float(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        v = v.replace(tzinfo=None)
        return v.date() if v.time() == dt.time(0) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    return sorted((tuple(str(_norm(x)) for x in r) for r in pdf.itertuples(index=False)))


def assert_same_rows(spark_df, sql: str, folder: str) -> None:
    """The Spark result and DuckDB's result of ``sql`` hold the same rows
    (as multisets) under the same column names."""
    a = spark_df.toPandas()
    b = duck(folder).execute(sql).fetchdf()
    assert list(a.columns) == list(b.columns)
    ra, rb = rows_of(a), rows_of(b)
    assert len(ra) == len(rb)
    assert ra == rb
