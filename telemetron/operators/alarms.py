"""Alarms for devices outside their configured range, corrected when late readings arrive.

What is kept is one row for each device and receive time: whether a reading lay
outside the range, and the lowest and highest that did.  Such rows can be
combined in any order, and repeated readings don't change them.  Alarms follow
from them at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemetron.operators import enrich

SCHEMA = (
    T.StructType()
    .add("device_name", T.StringType())
    .add("timestamp_rx", T.TimestampType())
    .add("is_out", T.BooleanType())
    .add("lowest", T.FloatType())
    .add("highest", T.FloatType())
)


def alarm_ranges(catalog: DataFrame) -> DataFrame:
    """The range of each device that has one, at the precision of measures."""
    ranged = catalog.where("device_id IS NOT NULL AND range_low IS NOT NULL AND range_high IS NOT NULL")
    return enrich.first_entries(ranged).select(
        F.col("device_id").alias("device_name"), F.col("range_low").cast("float"), F.col("range_high").cast("float"))


def checked_times(readings: DataFrame, ranges: DataFrame) -> DataFrame:
    """One row for each device with a range and each time at which a reading of it was received."""
    measure = F.col("measure")
    is_out = ~F.isnan(measure) & ((measure < F.col("range_low")) | (measure > F.col("range_high")))
    known = readings.where("device_name IS NOT NULL AND timestamp_rx IS NOT NULL AND measure IS NOT NULL")
    checked = known.select("device_name", "timestamp_rx", "measure").join(ranges, "device_name")
    outside = F.when(is_out, measure)
    return combined(checked.select("device_name", "timestamp_rx", is_out.alias("is_out"),
                                   outside.alias("lowest"), outside.alias("highest")))


def combined(times: DataFrame) -> DataFrame:
    """The same content with one row for each device and time."""
    return times.groupBy("device_name", "timestamp_rx").agg(
        F.max("is_out").alias("is_out"), F.min("lowest").alias("lowest"), F.max("highest").alias("highest"))


def _runs(rows: DataFrame, *key: str) -> DataFrame:
    """Unbroken runs of rows with equal ``is_out``, as one row each with the run's first time."""
    order = Window.partitionBy(*key).orderBy("timestamp_rx")
    changed = F.coalesce(F.col("is_out") != F.lag("is_out").over(order), F.lit(True)).cast("int")
    numbered = rows.withColumn("changed", changed).withColumn("run", F.sum("changed").over(order))
    return numbered.groupBy(*key, "run").agg(
        F.min("timestamp_rx").alias("timestamp_rx"), F.max("is_out").alias("is_out"),
        F.min("lowest").alias("lowest"), F.max("highest").alias("highest")).drop("run")


def alarms(times: DataFrame) -> DataFrame:
    """One row for each unbroken run of receive times at which a device was outside its range.

    ``cleared_at`` is the device's next receive time, null while the alarm
    lasts.  Runs are found within each day first, so that a busy device is
    spread over as many tasks as it has days; only runs are ordered across days.
    """
    daily = _runs(combined(times).withColumn("day", F.date_trunc("day", "timestamp_rx")), "device_name", "day")
    following = F.lead("timestamp_rx").over(Window.partitionBy("device_name").orderBy("timestamp_rx"))
    return _runs(daily, "device_name").withColumn("cleared_at", following).where("is_out").select(
        "device_name", F.col("timestamp_rx").alias("raised_at"), "cleared_at", "lowest", "highest")
