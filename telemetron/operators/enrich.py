"""Attach device-catalog attributes to readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from telemetron import schemas
from telemetron.functions import timefn
from telemetron.operators.clean import drop_incomplete

# Broadcast the catalog only when its measured size is below this many bytes.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

CATALOG_ATTRIBUTES = (
    "catalog_device_type",
    "catalog_description",
    "catalog_unit",
    "group_name",
    "edge_node",
    "range_low",
    "range_high",
)


def catalog_side(catalog: DataFrame) -> DataFrame:
    """The catalog columns a reading receives, keyed by ``device_id``."""
    return catalog.select(
        F.col("device_id").alias("_device_id"),
        F.col("device_type").alias("catalog_device_type"),
        F.col("description").alias("catalog_description"),
        F.col("unit").alias("catalog_unit"),
        "group_name",
        "edge_node",
        "range_low",
        "range_high",
    )


def catalog_bytes(catalog: DataFrame) -> int:
    """Measured size of the joined catalog columns (one small aggregate job)."""
    side = catalog_side(catalog)
    text = [F.coalesce(F.octet_length(c), F.lit(0)) for c in ("_device_id", "catalog_device_type",
                                                             "catalog_description", "catalog_unit",
                                                             "group_name", "edge_node")]
    size = side.select(sum(text, F.lit(48)).alias("b")).agg(F.sum("b")).first()[0]
    return int(size or 0)


def enrich(readings: DataFrame, catalog: DataFrame, broadcast_bytes: int | None = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Left join readings to catalog entries whose device_id equals device_name.

    A reading without an entry keeps null catalog columns; a device with
    several entries gives one row per entry.  The catalog is broadcast when
    its measured size is within ``broadcast_bytes`` (pass ``None`` to skip
    the measurement and let adaptive execution choose).  Otherwise the join
    shuffles both sides, and adaptive skew handling splits the partition of
    a device that sends a large share of all readings.
    """
    side = catalog_side(catalog)
    if broadcast_bytes is not None and catalog_bytes(catalog) <= broadcast_bytes:
        side = F.broadcast(side)
    joined = readings.join(side, F.col("device_name") == F.col("_device_id"), "left")
    return joined.select(*schemas.READING_COLUMNS, *CATALOG_ATTRIBUTES)


def unmatched_devices(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Devices that send readings but have no catalog entry, with row counts.

    Readings are counted per device first (partial aggregation collapses a
    hot device inside each task), so the anti-join only sees one row per
    device.
    """
    counts = (
        readings.where(F.col("device_name").isNotNull())
        .groupBy("device_name")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    known = catalog.select(F.col("device_id").alias("device_name")).where(F.col("device_name").isNotNull())
    return counts.join(known, "device_name", "left_anti")


def first_entries(catalog: DataFrame) -> DataFrame:
    """One catalog entry per ``device_id``: of several, the one with the lowest ``config_id``, then ``device_key``."""
    entry = F.struct("config_id", "device_key", *[c for c in catalog.columns if c not in ("config_id", "device_key", "device_id")])
    return catalog.groupBy("device_id").agg(F.min(entry).alias("_entry")).select("device_id", "_entry.*")


def device_ranges(catalog: DataFrame) -> DataFrame:
    """One value range per catalogued device: the hull of its entries' ranges."""
    known = catalog.where(F.col("range_low").isNotNull() & F.col("range_high").isNotNull())
    return known.groupBy("device_id").agg(
        F.min("range_low").alias("range_low"), F.max("range_high").alias("range_high")
    )


def range_violations(readings: DataFrame, catalog: DataFrame, unit: str = "day",
                     broadcast_bytes: int | None = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Complete readings outside their device's configured range, per device and bucket.

    For every (bucket of receive time, device) with at least one such
    reading: the number of complete readings, how many lie outside
    [range_low, range_high], and the lowest and highest of those.  Devices
    without a catalog range are not checked.  The per-device ranges (one row
    per device) are broadcast when their measured size allows; the
    aggregate's key contains the bucket, so a busy device spreads out.
    """
    ranges = device_ranges(catalog)
    if broadcast_bytes is not None:
        size = ranges.agg(F.sum(F.octet_length("device_id") + F.lit(40))).first()[0] or 0
        if size <= broadcast_bytes:
            ranges = F.broadcast(ranges)
    complete = drop_incomplete(readings)
    checked = complete.join(ranges, complete["device_name"] == ranges["device_id"], "inner")
    measure = F.col("measure")
    # Measures are 32-bit, so bounds are compared at that precision: 10.1 lies within a bound of 10.1.
    outside = (measure < F.col("range_low").cast("float")) | (measure > F.col("range_high").cast("float"))
    per_bucket = checked.groupBy(
        timefn.bucket_start(F.col("timestamp_rx"), unit).alias("timestamp_rx"),
        "device_name",
        "range_low",
        "range_high",
    ).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(outside, F.lit(1))).alias("out_of_range"),
        F.min(F.when(outside, measure)).alias("lowest_measure"),
        F.max(F.when(outside, measure)).alias("highest_measure"),
    )
    return per_bucket.where(F.col("out_of_range") > 0)


def attributes_as_of(readings: DataFrame, births: DataFrame) -> DataFrame:
    """Attach the attributes that each reading's device had last announced when the reading was received.

    ``readings`` needs ``device_name`` and ``timestamp_rx``; ``births`` is what
    ``decode.device_births`` returns.  Of births at one time the one with the
    highest ``msg_id`` counts.  Adds ``announced_at``, ``device_type``,
    ``description`` and ``unit``, all null before a device's first birth.

    Births are gathered per device and day, and each day also gets the last
    birth before it.  Readings join them by device and day, so a busy device is
    spread over as many tasks as it has days, and no task sorts its readings.
    """
    day = F.date_trunc("day", "timestamp_rx").alias("_day")
    birth = F.struct("announced_at", "msg_id", "device_type", "description", "unit")
    born = births.groupBy("device_name", F.date_trunc("day", "announced_at").alias("_day")).agg(
        F.collect_set(birth).alias("_births"))
    days = readings.select("device_name", day).distinct().join(born, ["device_name", "_day"], "full")
    before = Window.partitionBy("device_name").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    known = days.select("device_name", "_day", F.concat(
        F.coalesce("_births", F.array()), F.array(F.last(F.array_max("_births"), True).over(before))).alias("_births"))
    found = F.array_max(F.filter("_births", lambda b: b["announced_at"] <= F.col("timestamp_rx")))
    joined = readings.select("*", day).join(known, ["device_name", "_day"], "left").withColumn("_birth", found)
    return joined.select(*[joined[c] for c in readings.columns], *[
        F.col("_birth")[c].alias(c) for c in ("announced_at", "device_type", "description", "unit")])
