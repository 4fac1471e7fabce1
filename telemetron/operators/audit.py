"""Checks of a stored rollup table: against the readings, and for keys that hold several versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetron.functions import timefn
from telemetron.operators import rollup

GROUP = ("timestamp_rx", "device_name", "device_type", "description", "unit", "batch")
MEASURES = ("maximum_measure", "minimum_measure", "mean_measure")
#: A stored mean may be off by this much, or by this share of its size.
MEAN_STEP, MEAN_SHARE = 0.0015, 1e-6


def _mean_differs(found: Column, expected: Column) -> Column:
    off, size = F.abs(found - expected), F.abs(expected)
    share = F.when(size < float("inf"), size * MEAN_SHARE).otherwise(0.0)
    return (found != expected) & (off > MEAN_STEP) & (off > share)


def reconcile(readings: DataFrame, stored: DataFrame, units=timefn.STANDARD_UNITS) -> DataFrame:
    """Groups whose stored rollup is missing, left over or different from the readings' rollup.

    Both sides meet in one aggregate, which also matches null keys.  The
    lowest and highest stored value of a measure show whether any stored row
    disagrees; a null measure always does.
    """
    units = timefn.check_units(units)
    columns = [*GROUP, *[F.col(m).cast("double").alias(m) for m in MEASURES]]
    expected = rollup.rollup(readings, units, stored=True, strategy="cascade").select(*columns, F.lit(False).alias("is_stored"))
    found = stored.where(F.col("batch").isin(*units)).select(*columns, F.lit(True).alias("is_stored"))
    is_stored = F.col("is_stored")
    sides = []
    for m in MEASURES:
        ours = F.when(is_stored, F.col(m))
        sides += [F.max(F.when(~is_stored, F.col(m))).alias(f"expected_{m}"),
                  F.min(ours).alias(f"lowest_{m}"), F.max(ours).alias(f"highest_{m}")]
    any_null = F.greatest(*[F.col(m).isNull() for m in MEASURES])
    groups = expected.unionByName(found).groupBy(*GROUP).agg(
        F.count_if(is_stored).alias("stored_rows"), F.count_if(~is_stored).alias("expected_rows"),
        F.count_if(is_stored & any_null).alias("null_rows"), *sides)
    differs = F.col("null_rows") > 0
    for m in MEASURES:
        for side in ("lowest", "highest"):
            value, wanted = F.col(f"{side}_{m}"), F.col(f"expected_{m}")
            differs |= _mean_differs(value, wanted) if m == "mean_measure" else value != wanted
    problem = (F.when(F.col("stored_rows") == 0, "missing")
               .when(F.col("expected_rows") == 0, "left over")
               .when(differs, "different"))
    return groups.select(*GROUP, problem.alias("problem"), "stored_rows").where("problem IS NOT NULL")


def distinct_versions(stored: DataFrame) -> DataFrame:
    """Each different rollup row once, with ``versions``: how many of them share its key.

    Rows with one version can stay in a table with unique keys; nothing says
    which of several versions is right.
    """
    key = Window.partitionBy(*rollup.ROLLUP_KEY)
    return stored.distinct().withColumn("versions", F.count(F.lit(1)).over(key))
