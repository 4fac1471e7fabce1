"""Partial rollups that can be combined, with means that no order of the readings changes.

A partial holds the number, maximum, minimum and exact sum of a group's
measures.  Sums of floating-point numbers depend on their order, so measures
are summed as whole numbers: each is a multiple of a power of two that follows
from its size, its ``scale``, and a group has one row for each scale among its
measures.  Combining partials adds whole numbers, in any order.

Buckets of a second or another unit up to a day add up to those of every coarser
unit, so partials are kept for the finest unit alone.  Their ``batch`` lists all
units that they serve, joined by commas.
"""

from __future__ import annotations

from math import inf, nan

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemetron.functions import timefn
from telemetron.operators.clean import drop_incomplete
from telemetron.operators.rollup import GROUP_COLUMNS, UNITS_OF_A_DAY, dealt_by_day, stack

KEY = ("timestamp_rx", *GROUP_COLUMNS, "batch")
SCHEMA = T.StructType([T.StructField("timestamp_rx", T.TimestampType())] + [
    T.StructField(name, T.StringType()) for name in (*GROUP_COLUMNS, "batch")] + [
    T.StructField("scale", T.IntegerType()), T.StructField("total", T.LongType()), T.StructField("readings", T.LongType()),
    T.StructField("maximum_measure", T.FloatType()), T.StructField("minimum_measure", T.FloatType())])
#: Smallest positive 32-bit float, 2 ** -149, and how many powers of two share a scale.
LOWEST, WIDTH = 149, 8
PLUS_INFINITY, MINUS_INFINITY = 100, 101


def _scale(measure: Column) -> Column:
    """Number of a power of two that divides ``measure`` and is at most 2 ** 34 times smaller."""
    # A float has 24 digits; one more power of two makes up for an inexact logarithm.
    power = F.floor(F.log2(F.abs(measure.cast("double")))) - 24
    scale = F.greatest(F.floor((power + LOWEST) / WIDTH), F.lit(0)).cast("int")
    return F.when(measure == F.lit(inf), PLUS_INFINITY).when(measure == F.lit(-inf), MINUS_INFINITY).when(
        measure == 0, 0).otherwise(scale)


def partial_rollups(readings: DataFrame, units=timefn.UNITS) -> DataFrame:
    """Partials of the complete rows of ``readings`` that serve every calendar unit in ``units``.

    A scale's sum is exact for up to 500 million readings of a group; beyond,
    the job fails rather than wrap.
    """
    units, at, measure = timefn.check_units(units), F.col("timestamp_rx"), F.col("measure")
    finest = next((u for u in UNITS_OF_A_DAY if u in units), "day")
    finite = F.abs(measure) < F.lit(inf)
    whole = (measure.cast("double") / F.pow(F.lit(2.0), F.col("scale") * WIDTH - LOWEST)).cast("long")
    scaled = drop_incomplete(readings).withColumn("scale", _scale(measure)).select(
        timefn.bucket_start(at, finest).alias("timestamp_rx"), *GROUP_COLUMNS, "measure", "scale",
        F.when(finite, whole).otherwise(0).alias("whole"))
    return scaled.groupBy("timestamp_rx", *GROUP_COLUMNS, "scale").agg(
        F.sum("whole").alias("total"), F.count("*").alias("readings"), F.max("measure").alias("maximum_measure"),
        F.min("measure").alias("minimum_measure")).withColumn("batch", F.lit(",".join(units))).where(
        F.lit(bool(units))).select(*SCHEMA.fieldNames())


def _sums() -> list[Column]:
    return [F.sum("total").alias("total"), F.sum("readings").alias("readings"),
            F.max("maximum_measure").alias("maximum_measure"), F.min("minimum_measure").alias("minimum_measure")]


def combined(partials: DataFrame) -> DataFrame:
    """Fewer partials with the same content: one row for each group and scale."""
    return partials.groupBy(*KEY, "scale").agg(*_sums()).select(*SCHEMA.fieldNames())


def exact_mean(scales, totals, readings: int) -> float:
    """Mean of measures given by their sums per scale, rounded half away from zero to 3 places."""
    if PLUS_INFINITY in scales or MINUS_INFINITY in scales:
        return nan if PLUS_INFINITY in scales and MINUS_INFINITY in scales else inf if PLUS_INFINITY in scales else -inf
    total = sum(int(t) << WIDTH * int(s) for s, t in zip(scales, totals))  # in units of 2 ** -149
    thousandths = (2000 * abs(total) + (readings << LOWEST)) // (readings << LOWEST + 1)
    return (thousandths if total > 0 else -thousandths) / 1000


def rollups_of(partials: DataFrame, units=timefn.UNITS) -> DataFrame:
    """The rollups of ``units`` that ``partials`` add up to, with the number of readings of each group.

    Units that the partials do not serve have no rows.  Partials are shuffled
    once for all units up to a day, and one for each day again.
    """
    units = timefn.check_units(units)

    @F.pandas_udf("double")
    def mean(scales: pd.Series, totals: pd.Series, readings: pd.Series) -> pd.Series:
        return pd.Series([exact_mean(s, t, n) for s, t, n in zip(scales, totals, readings.tolist())], dtype=float)

    def serves(unit: str, served: str) -> Column:
        return F.array_contains(F.split(served, ","), unit)

    def groups(sums: DataFrame, *key: str) -> DataFrame:
        return sums.groupBy(*key).agg(F.collect_list(F.struct("scale", "total")).alias("sums"), *_sums()[1:])

    def of_a_day(unit: str) -> DataFrame:
        key = "_day", "timestamp_rx", *GROUP_COLUMNS
        # A filter on an aggregated column stays above the shuffle, so that all units can share it.
        sums = dealt.withColumn("timestamp_rx", timefn.bucket_start(F.col("timestamp_rx"), unit)).groupBy(
            *key, "batch", "scale").agg(F.min("batch").alias("_served"), *_sums())
        return groups(sums.where(serves(unit, "_served")), *key).withColumn("batch", F.lit(unit)).drop("_day")

    dealt = dealt_by_day(partials)
    parts = [of_a_day(unit) for unit in units if unit in UNITS_OF_A_DAY]
    coarse = [unit for unit in units if unit not in UNITS_OF_A_DAY]
    if coarse:
        days = dealt.groupBy("_day", *GROUP_COLUMNS, "batch", "scale").agg(F.min("timestamp_rx").alias("_at"), *_sums())
        pairs = F.array(*[F.when(serves(unit, "batch"), F.struct(
            F.lit(unit).alias("batch"), timefn.bucket_start(F.col("_at"), unit).alias("timestamp_rx"))) for unit in coarse])
        fanned = days.select(F.inline(F.array_compact(pairs)), *GROUP_COLUMNS, "scale", "total", "readings",
                             "maximum_measure", "minimum_measure")
        parts.append(groups(fanned.repartition(*KEY).groupBy(*KEY, "scale").agg(*_sums()), *KEY))
    exact = F.coalesce(mean("sums.scale", "sums.total", "readings"), F.lit(nan))  # pandas hands NaN back as null
    return stack(*parts).select(*KEY, "readings", "maximum_measure", exact.alias("mean_measure"), "minimum_measure")
