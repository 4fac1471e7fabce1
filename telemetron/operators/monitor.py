"""Health of the fleet and its data flow: delays, silent devices, daily means and present state."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetron.functions import topic as topicfn
from telemetron.operators import enrich


def delivery_delays(readings: DataFrame) -> DataFrame:
    """Median, 95th percentile and maximum delay per UTC day, group and edge node.

    A delay is receive time minus device time in whole milliseconds, negative
    when the device clock runs ahead.  Percentiles are exact: the smallest
    delay that so many of the readings do not exceed.  Equal delays are
    counted before any group is sorted, so a busy node costs one row per
    distinct delay.  Readings without a time or an edge node are left out.
    """
    group = ["day", "group_name", "edge_node"]
    topic = F.col("topic")
    delays = readings.select(
        F.date_trunc("day", "timestamp_rx").alias("day"),
        topicfn.group_of(topic).alias("group_name"),
        topicfn.topic_part(topic, 3).alias("edge_node"),
        (F.unix_millis("timestamp_rx") - F.unix_millis("timestamp")).alias("delay"),
    ).where("edge_node IS NOT NULL AND delay IS NOT NULL")
    counted = delays.groupBy(*group, "delay").agg(F.count(F.lit(1)).alias("n"))
    nodes = Window.partitionBy(*group)
    ranked = counted.select(
        *group, "delay", "n",
        F.sum("n").over(nodes.orderBy("delay").rowsBetween(Window.unboundedPreceding, 0)).alias("up_to"),
        F.sum("n").over(nodes).alias("total"),
    )
    return ranked.groupBy(*group).agg(
        F.sum("n").alias("readings"),
        F.min(F.expr("CASE WHEN 100 * up_to >= 50 * total THEN delay END")).alias("median_ms"),
        F.min(F.expr("CASE WHEN 100 * up_to >= 95 * total THEN delay END")).alias("p95_ms"),
        F.max("delay").alias("max_ms"),
    )


def device_silences(readings: DataFrame, limit: timedelta = timedelta(hours=24)) -> DataFrame:
    """Stretches of more than ``limit`` without a reading of a device.

    ``silent_until`` is null, and the length runs to the latest receive time
    of all devices, when the device has not sent again.  Two readings in one
    slot of length ``limit`` are never further apart than that, so only the
    first and last time of each slot are compared, however much a device sends.
    """
    micros = limit // timedelta(microseconds=1)
    received = F.unix_micros("timestamp_rx")
    slots = (
        readings.where("device_name IS NOT NULL AND timestamp_rx IS NOT NULL")
        .groupBy("device_name", (received - F.pmod(received, F.lit(micros))).alias("slot"))
        .agg(F.min("timestamp_rx").alias("first"), F.max("timestamp_rx").alias("silent_from"))
    )
    end = slots.agg(F.max("silent_from")).scalar()
    gaps = slots.select(
        "device_name", "silent_from",
        F.lead("first").over(Window.partitionBy("device_name").orderBy("slot")).alias("silent_until"),
    ).withColumn("gap", F.unix_micros(F.coalesce("silent_until", end)) - F.unix_micros("silent_from"))
    return gaps.where(F.col("gap") > micros).select(
        "device_name", "silent_from", "silent_until", F.expr("gap DIV 1000000").alias("silent_seconds"))


def time_weighted_means(readings: DataFrame, hold: timedelta = timedelta(hours=24)) -> DataFrame:
    """Mean per device, unit and UTC day, each value weighted by how long it held.

    A value holds until the next receive time of its device and unit, but at
    most for ``hold``; the last one holds for no time.  Of values received at
    the same time the largest counts.  Time that crosses midnight is divided
    between the days.  Values within a day are compared by the task of that
    day, and only one row per day is ordered across days, so a device that
    sends much of the data is spread over many tasks.
    """
    series, second = ["device_name", "unit"], 1_000_000
    day_length, longest = F.lit(86_400 * second), F.lit(hold // timedelta(microseconds=1))
    at = F.unix_micros("timestamp_rx")
    finite = readings.where("device_name IS NOT NULL AND unit IS NOT NULL").where(F.abs("measure") < F.lit(float("inf")))
    placed = finite.select(*series, (at - F.pmod(at, day_length)).alias("day"), at.alias("at"), "measure").where("at IS NOT NULL")
    # One shuffle by day serves both the grouping by time and the comparison of neighbours.
    values = placed.repartition(*series, "day").groupBy(*series, "day", "at").agg(F.max("measure").cast("double").alias("measure"))
    until = F.lead("at").over(Window.partitionBy(*series, "day").orderBy("at"))
    held = values.withColumn("until", until).withColumn(
        "held", F.when(F.col("until").isNotNull(), F.least(F.col("until") - F.col("at"), longest)).otherwise(0))
    days = held.groupBy(*series, "day").agg(
        F.sum("held").alias("held"), F.sum(F.col("measure") * F.col("held")).alias("weighted"),
        F.min("at").alias("first"), F.max("at").alias("last"), F.max_by("measure", "at").alias("measure"))
    # The last value of a day holds until the first of the next day that has any.
    ends = days.withColumn("next", F.lead("first").over(Window.partitionBy(*series).orderBy("day"))).withColumn(
        "until", F.when(F.col("next").isNotNull(), F.least("next", F.col("last") + longest)))

    def part(day):
        span = F.least("until", day + day_length) - F.greatest("last", day)
        return F.struct(day.alias("day"), span.alias("held"), (F.col("measure") * span).alias("weighted"))

    crossing = F.transform(F.sequence("day", F.col("until") - 1, day_length), part)
    parts = F.concat(F.array(F.struct("day", "held", "weighted")), F.coalesce(crossing, F.array()))
    covered = ends.select(*series, F.inline(parts)).groupBy("day", *series).agg(
        F.sum("held").alias("held"), F.sum("weighted").alias("weighted")).where("held > 0")
    return covered.select(
        F.timestamp_micros("day").alias("day"), *series, (F.col("held") / second).alias("covered_seconds"),
        (F.col("weighted") / F.col("held")).alias("mean_measure"))


def fleet_status(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every configured or reporting device with its place, its last value and whether that is in range.

    Of several catalog entries the first counts, by file and key.  Of values
    received at the same last time the one measured last counts, then the
    largest.  Readings are reduced to one row per device before the join.
    """
    usable = readings.where("device_name IS NOT NULL AND timestamp_rx IS NOT NULL AND measure IS NOT NULL").where(~F.isnan("measure"))
    latest = usable.groupBy("device_name").agg(F.max(F.struct("timestamp_rx", "timestamp", "measure")).alias("last"))
    entries = enrich.first_entries(catalog.where("device_id IS NOT NULL"))
    joined = entries.join(latest, F.col("device_id") == F.col("device_name"), "full")
    measure = F.col("last.measure")
    return joined.select(
        F.coalesce("device_id", "device_name").alias("device_name"), F.col("device_id").isNotNull().alias("configured"),
        "group_name", "edge_node", F.col("last.timestamp_rx").alias("last_seen"), measure.alias("last_measure"),
        ((measure >= F.col("range_low").cast("float")) & (measure <= F.col("range_high").cast("float"))).alias("in_range"))
