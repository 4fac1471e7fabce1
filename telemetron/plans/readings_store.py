"""A lasting readings table that ingest appends to while it is read and compacted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemetron import schemas
from telemetron.plans import storage
from telemetron.plans.snapshots import SnapshotTable


def readings_table(spark: SparkSession, path: str) -> SnapshotTable:
    """The readings table at ``path``; it need not exist yet."""
    return SnapshotTable(spark, path, schemas.READINGS)


def append(table: SnapshotTable, readings: DataFrame, delivery: str, stream: str | None = None) -> bool:
    """Append readings unless the same delivery was appended before; returns whether it was new."""
    return table.add(storage.conform(readings, schemas.READINGS), delivery, stream)


def compact(table: SnapshotTable, fewest: int = 16) -> int:
    """Merge small appends into few files, ordered by receive time; returns the number of parts merged.

    Each file then covers its own stretch of time, so that a read of one day
    skips most of them by their statistics.  Every row stays as it is.  Appends
    and readers go on meanwhile, and a run without new appends changes nothing.
    ``fewest`` appends start a merge; with 1, the last one is put in order too.
    """
    return table.merge(lambda rows: rows.repartitionByRange("timestamp_rx").sortWithinPartitions("timestamp_rx"), fewest)
