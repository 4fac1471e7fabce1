"""A lasting store of partial rollups that grows by deliveries of new readings alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemetron.functions import timefn
from telemetron.operators import partials
from telemetron.plans.snapshots import SnapshotTable


def partial_store(spark: SparkSession, path: str) -> SnapshotTable:
    """The store at ``path``; it need not exist yet."""
    return SnapshotTable(spark, path, partials.SCHEMA)


def add_readings(store: SnapshotTable, readings: DataFrame, delivery: str, units=timefn.UNITS, stream: str | None = None) -> bool:
    """Add a delivery of new readings to the store; returns false if it was added before.

    Only the delivered readings are read.  Deliveries may come in any order
    and may be cut short and repeated; each counts once.  ``stream`` names a
    source that repeats no delivery but its last.  Sixteen deliveries are
    combined into one part, sixteen of those into a larger one, and so on.
    """
    added = store.add(partials.partial_rollups(readings, units), delivery, stream)
    store.merge(partials.combined)
    return added


def stored_rollups(store: SnapshotTable, *units: str) -> DataFrame:
    """Current rollups of ``units``, or of all that the store holds."""
    return partials.rollups_of(store.rows(), units or timefn.UNITS)
