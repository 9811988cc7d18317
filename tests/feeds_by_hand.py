"""Small feed folders from rows written in a test."""

from __future__ import annotations

import datetime as dt
import os

from boxscore import schemas

DAY = dt.datetime(2024, 9, 1)
PLAY = {"game_id": "g1", "play_id": 1, "season": 2024, "week": 1, "game_date": "2024-09-08", "posteam": "AAA", "ingested_at": DAY}
GAME = {"season": 2024, "week": 1, "gameday": dt.date(2024, 9, 8), "home_team": "AAA", "away_team": "BBB", "game_status": "final",
        "home_score": 20, "away_score": 10, "stadium": "S", "game_type": "REG", "updated_at": DAY}
TEAMS = [{"team_id": i + 1, "team_abbr": x, "team_name": x, "city": x, "conference": "C", "division": "D", "active": 1} for i, x in enumerate(("AAA", "BBB", "CCC"))]


def a_pass(player: str, yards: float, **more) -> dict:
    return PLAY | {"passer_player_id": player, "pass_attempt": 1.0, "complete_pass": 1.0, "passing_yards": yards} | more


def write_feeds(spark, folder: str, without: dict[str, tuple[str, ...]] | None = None, **tables: list[dict]) -> str:
    """Write every feed and stored table, empty unless given; ``without``
    names columns that a feed's files lack."""
    stored = {file: schemas.WAREHOUSE[table].schema for table, file in schemas.PRIOR_TABLES.items()}
    for name, schema in {**schemas.FEEDS, **stored}.items():
        rows = [tuple(r.get(c) for c in schema.fieldNames()) for r in tables.get(name, TEAMS if name == "teams" else [])]
        absent = (without or {}).get(name, ())
        spark.createDataFrame(rows, schema).coalesce(1).drop(*absent).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
