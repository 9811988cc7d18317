"""Typed access to a folder of feed tables and earlier warehouse state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boxscore import schemas
from boxscore.sources.feeds import only_delivered, read_feed, read_table


class FeedTables:
    """The raw feeds (``plays``, ``rosters``, ``injury_reports``,
    ``schedules``, ``teams``) and the prior warehouse state
    (``prior_players``, ...) found in one folder, each read with its declared
    schema."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def feed(self, name: str) -> DataFrame:
        return read_feed(self.spark, self.folder, name)

    def plays(self) -> DataFrame:
        """Play rows; an absent column that stats are made of fails by name."""
        return read_feed(self.spark, self.folder, "plays", required=schemas.PLAY_STAT_COLUMNS)

    def rosters(self) -> DataFrame:
        """Roster lines; an absent column that names a player fails by name."""
        return read_feed(self.spark, self.folder, "rosters", required=schemas.ROSTER_KEY_COLUMNS)

    def injury_reports(self) -> DataFrame:
        return read_feed(self.spark, self.folder, "injury_reports", required=("player_id",))

    def injury_lines(self) -> DataFrame:
        """Injury lines with only the columns that their files have."""
        return only_delivered(self.injury_reports(), self.folder, "injury_reports")

    def roster_lines(self) -> DataFrame:
        """Roster lines with only the columns that their files have."""
        return only_delivered(self.rosters(), self.folder, "rosters")

    def schedules(self) -> DataFrame:
        return self.feed("schedules")

    def teams(self) -> DataFrame:
        return self.feed("teams")

    def drives(self) -> DataFrame:
        return self.feed("drives")

    def prior(self, table: str) -> DataFrame:
        """The earlier-load state of a warehouse table (e.g. ``dim_player``
        from ``prior_players``), typed as the table's spec declares."""
        spec = schemas.WAREHOUSE[table]
        return read_table(self.spark, self.folder, schemas.PRIOR_TABLES[table], spec.schema)
