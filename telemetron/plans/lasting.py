"""The lasting readings and rollup tables of one installation, and the stages that work on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from telemetron import schemas
from telemetron.functions import timefn
from telemetron.operators import fetch, rollup
from telemetron.plans import readings_store, storage
from telemetron.plans.snapshots import SnapshotTable
from telemetron.streaming import jobs as streams


class TelemetryTables:
    """Readings and rollups under ``path``, which need not exist yet.

    Each stage can be started alone, by its own job: what the stages share are
    the tables.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self.readings = readings_store.readings_table(spark, f"{self.path}/readings")
        self.rollups = SnapshotTable(spark, f"{self.path}/rollups", schemas.ROLLUPS)

    def reset(self) -> None:
        """Make both tables empty; only ever called on explicit request, and while no ingest is running.

        The next ingest reads its messages from their beginning.  Files of
        earlier versions stay; ``unused_folders`` of either table lists them.
        """
        self.readings.clear()
        self.rollups.clear()

    def ingest(self, messages: DataFrame, available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
        """Append the readings of a message stream, after those that an earlier ingest appended.

        With ``available_now`` it ends when all present messages are stored,
        otherwise it runs until stopped.  Started again, it goes on where it was.
        """
        checkpoint = f"{self.path}/ingest/since-{self.readings.version().cleared}"
        return streams.append_to_table(messages, self.readings, checkpoint, available_now, interval)

    def roll_up(self, units=timefn.STANDARD_UNITS) -> None:
        """Replace the rollups of ``units`` by those of the stored readings, in one step; others stay."""
        units = timefn.check_units(units)
        others = self.rollups.rows().where(~F.col("batch").isin(*units))
        rolled = storage.conform(rollup.rollup(self.readings.rows(), units, stored=True, strategy="cascade"), schemas.ROLLUPS)
        # Files that hold one granularity each let a fetch skip the rest by their statistics.
        self.rollups.replace(rolled.unionByName(others).repartitionByRange("batch", "timestamp_rx").sortWithinPartitions("batch"))

    def fetch(self, granularity: str) -> DataFrame:
        """Stored rollups of one granularity as API records, or the not-found error."""
        return fetch.fetch_granularity(self.rollups.rows(), granularity)

    def answer(self, requests: DataFrame) -> DataFrame:
        """Record count, or the not-found error, for each logged fetch request."""
        return fetch.serve_requests(requests, self.rollups.rows())
