"""Per-device max / mean / min of ``measure`` per calendar bucket of receive time.

Buckets are ``timestamp_rx`` truncated to a calendar unit; a group is
(bucket, device_name, device_type, description, unit), compared exactly, so
a metadata change inside a bucket gives two rows.  The mean is rounded half
away from zero to 3 places; max and min stay 32-bit floats.

By default, several granularities are computed from **one scan and one
shuffle**: each complete reading is fanned out to one (batch, bucket) pair per
unit and a single hash aggregate groups them all.  The partial (map-side) aggregate
collapses coarse buckets inside each task before the shuffle, and the
shuffle key always contains the bucket, so a device that sends a third of
all readings still spreads over many reducers.

Batch jobs over whole tables use the cascade instead: it shuffles each reading
once, by its day and group, and keeps the groups of one unit at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetron import schemas
from telemetron.functions import timefn
from telemetron.operators.clean import drop_incomplete

GROUP_COLUMNS = ("device_name", "device_type", "description", "unit")
ROLLUP_KEY = ("timestamp_rx", "device_name", "batch")


def measure_aggregates() -> list[Column]:
    """Max, mean rounded half away from zero to 3 places, and min of ``measure``."""
    measure = F.col("measure")
    return [
        F.max(measure).alias("maximum_measure"),
        F.round(F.avg(measure), 3).alias("mean_measure"),
        F.min(measure).alias("minimum_measure"),
    ]


def rollup_columns(rollups: DataFrame, stored: bool) -> DataFrame:
    """Rollup rows in table column order; ``stored`` narrows the mean to FLOAT."""
    mean = F.col("mean_measure")
    return rollups.select(
        "timestamp_rx",
        "device_name",
        "device_type",
        "description",
        "maximum_measure",
        (mean.cast("float") if stored else mean).alias("mean_measure"),
        "minimum_measure",
        "unit",
        "batch",
    )


# Units whose buckets lie inside one day.
UNITS_OF_A_DAY = ("second", "minute", "hour", "day")


def dealt_by_day(rows: DataFrame, zone: str | None = None) -> DataFrame:
    """``rows`` with their day as column ``_day``; those of one day and group lie together.

    Buckets of up to a day then need no further shuffle if ``_day`` is among
    the grouping columns.
    """
    day = timefn.bucket_start(F.col("timestamp_rx"), "day", zone)
    return rows.withColumn("_day", day).repartition("_day", *GROUP_COLUMNS)


def _cascade(complete: DataFrame, units, zone: str | None) -> DataFrame:
    """Shuffle each reading once, for all units up to a day, and one partial a day for the coarser ones.

    Each unit has its own aggregate, which reads the same shuffle.  A task so
    holds the groups of one unit for one part of the shuffled readings.
    """
    dealt = dealt_by_day(complete.select("timestamp_rx", *GROUP_COLUMNS, "measure"), zone)
    columns = ("timestamp_rx", *GROUP_COLUMNS, "batch", "maximum_measure", "mean_measure", "minimum_measure")
    parts = []
    for unit in (u for u in units if u in UNITS_OF_A_DAY):
        bucketed = dealt.withColumn("timestamp_rx", timefn.bucket_start(F.col("timestamp_rx"), unit, zone))
        grouped = bucketed.groupBy("_day", "timestamp_rx", *GROUP_COLUMNS).agg(*measure_aggregates())
        parts.append(grouped.withColumn("batch", F.lit(unit)).select(*columns))
    coarse = [u for u in units if u not in UNITS_OF_A_DAY]
    if coarse:
        measure = F.col("measure")
        days = dealt.groupBy("_day", *GROUP_COLUMNS).agg(
            F.min("timestamp_rx").alias("_at"), F.sum(measure.cast("double")).alias("_sum"), F.count(measure).alias("_n"),
            F.max(measure).alias("_max"), F.min(measure).alias("_min"))
        pairs = F.array(*[F.struct(F.lit(u).alias("batch"), timefn.bucket_start(F.col("_at"), u, zone).alias("timestamp_rx"))
                          for u in coarse])
        parts.append(days.select(F.inline(pairs), *GROUP_COLUMNS, "_sum", "_n", "_max", "_min").groupBy(
            "timestamp_rx", *GROUP_COLUMNS, "batch").agg(
            F.max("_max").alias("maximum_measure"), F.round(F.sum("_sum") / F.sum("_n"), 3).alias("mean_measure"),
            F.min("_min").alias("minimum_measure")).select(*columns))
    return stack(*parts)


def rollup_complete(complete: DataFrame, units, zone: str | None = None, stored: bool = False,
                    strategy: str = "fanout") -> DataFrame:
    """Roll up readings that are already known to be complete.

    ``stored=True`` narrows the mean to FLOAT after rounding, as the rollup
    table stores it; otherwise it stays DOUBLE.  ``strategy`` chooses how
    several units are computed: ``"fanout"`` (one shuffle; every reading is
    fanned out to each unit before the partial aggregate) or ``"cascade"``
    (every reading is shuffled once, and one partial for each day and group
    again).  Where devices send few readings per bucket, the fan-out shuffles
    and keeps in memory nearly one row per reading and unit, so the cascade is
    the choice for large tables.  Streams need the fan-out.
    """
    units = timefn.check_units(units)
    if strategy not in ("fanout", "cascade"):
        raise ValueError(f"unknown rollup strategy {strategy!r}")
    ts = F.col("timestamp_rx")
    if not units:
        empty = complete.where(F.lit(False)).select(
            ts.alias("timestamp_rx"), *GROUP_COLUMNS, F.lit("").alias("batch"), "measure"
        )
        grouped = empty.groupBy("timestamp_rx", *GROUP_COLUMNS, "batch").agg(*measure_aggregates())
        return rollup_columns(grouped, stored)
    if len(units) == 1:
        (unit,) = units
        bucketed = complete.select(
            timefn.bucket_start(ts, unit, zone).alias("timestamp_rx"),
            *GROUP_COLUMNS,
            "measure",
        )
        grouped = bucketed.groupBy("timestamp_rx", *GROUP_COLUMNS).agg(*measure_aggregates())
        return rollup_columns(grouped.withColumn("batch", F.lit(unit)), stored)
    if strategy == "cascade":
        return rollup_columns(_cascade(complete, units, zone), stored)
    pairs = F.array(
        *[F.struct(F.lit(u).alias("batch"), timefn.bucket_start(ts, u, zone).alias("timestamp_rx")) for u in units]
    )
    fanned = complete.select(F.inline(pairs), *GROUP_COLUMNS, "measure")
    grouped = fanned.groupBy("timestamp_rx", *GROUP_COLUMNS, "batch").agg(*measure_aggregates())
    return rollup_columns(grouped, stored)


def rollup(readings: DataFrame, units, zone: str | None = None, stored: bool = False,
           strategy: str = "fanout") -> DataFrame:
    """Drop incomplete readings, then roll up at every unit in ``units``."""
    units = timefn.check_units(units)
    return rollup_complete(drop_incomplete(readings), units, zone, stored, strategy)


def rollup_all(readings: DataFrame, stored: bool = False, strategy: str = "fanout") -> DataFrame:
    """The six standard granularities, second to year, told apart by batch."""
    return rollup(readings, timefn.STANDARD_UNITS, stored=stored, strategy=strategy)


def stack(*rollups: DataFrame) -> DataFrame:
    """Stack rollups of several granularities into one table (UNION ALL by name).

    Stacking one-unit rollups gives the same rows as ``rollup`` over all
    those units, which does the work in a single pass.
    """
    out = rollups[0]
    for more in rollups[1:]:
        out = out.unionByName(more)
    return out


def key_counts(rollups: DataFrame, name: str = "rows") -> DataFrame:
    """Rows per rollup key (bucket, device, granularity)."""
    return rollups.groupBy(*ROLLUP_KEY).agg(F.count(F.lit(1)).alias(name))


def key_conflicts(rollups: DataFrame) -> DataFrame:
    """Keys held by more than one rollup row, with their row count.

    They arise when a device's type, description or unit differs inside
    one bucket.  The input is already aggregated, so this second shuffle is
    small next to the rollup itself.
    """
    return key_counts(rollups).where(F.col("rows") > 1)


def duplicate_keys(stored: DataFrame) -> DataFrame:
    """Keys of a stored rollup table held by two or more rows.

    ``versions`` counts the distinct rows among them (1: pure repeats).
    Exact repeats are collapsed first, so the second aggregate sees each
    distinct row once.
    """
    distinct_rows = stored.groupBy(*schemas.ROLLUP_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per_key = distinct_rows.groupBy(*ROLLUP_KEY).agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("versions")
    )
    return per_key.where(F.col("rows") > 1)


def store_conflicts(new_rollups: DataFrame, stored: DataFrame) -> DataFrame:
    """Keys present both among new rollup rows and in the stored table."""
    new = key_counts(new_rollups, "new_rows")
    old = key_counts(stored, "stored_rows")
    return new.join(old, list(ROLLUP_KEY), "inner").select(*ROLLUP_KEY, "new_rows", "stored_rows")


def append_conflicts(new_rollups: DataFrame, stored: DataFrame) -> DataFrame:
    """Keys that an append would repeat: twice among new rows, or already stored.

    ``in_store`` counts stored rows with the key (0 when none).  Conflicts
    among stored rows alone are not reported.
    """
    new = key_counts(new_rollups, "in_new")
    old = key_counts(stored, "in_store")
    joined = new.join(old, list(ROLLUP_KEY), "left").select(
        *ROLLUP_KEY, "in_new", F.coalesce(F.col("in_store"), F.lit(0)).cast("long").alias("in_store")
    )
    return joined.where((F.col("in_new") > 1) | (F.col("in_store") > 0))
