"""Rollup runs that maintain a stored rollup table.

* ``run_rollup``: full recompute of chosen granularities, idempotent.
* ``append_guarded``: append only when no rollup key would repeat.
* ``merge_touched``: incremental; recompute exactly the buckets that new
  readings touch and rewrite only the storage periods holding them.

Intermediate results are written to a new folder (``work_dir``, which must
not exist yet) before the table is changed.  That cuts the lineage (an
executor lost later never re-runs the rollup) and keeps a job from reading
the very files it overwrites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetron import schemas
from telemetron.functions import timefn
from telemetron.operators import rollup as ops
from telemetron.operators.clean import drop_incomplete
from telemetron.plans import storage


def run_rollup(spark: SparkSession, readings: DataFrame, table: str, units=timefn.STANDARD_UNITS) -> DataFrame:
    """Roll readings up at ``units`` and replace those granularities in ``table``.

    Unknown units raise before anything is written; an empty list writes
    nothing.  One scan serves all units.  Other
    granularities in the table stay as they are, and a rerun over the same
    readings leaves the table unchanged.  Without a complete reading the
    granularities become empty.  Returns the rows written.
    """
    units = timefn.check_units(units)
    rows = ops.rollup(readings, units, stored=True, strategy="cascade")
    if not units:
        return storage.conform(rows, schemas.ROLLUPS)
    storage.write_rollups(rows, table)
    if drop_incomplete(readings).isEmpty():
        storage.empty_rollups(spark, table, units)
    return storage.read_rollups(spark, table).where(F.col("batch").isin(*units))


def append_guarded(spark: SparkSession, readings: DataFrame, table: str, work_dir: str) -> DataFrame:
    """Append the six-granularity rollup of ``readings`` unless a key repeats.

    A key (bucket, device, granularity) conflicts when two new rows hold
    it, or a new row and a stored row do.  The conflicts are returned; when
    there are none every new row is appended, otherwise nothing is.
    """
    staged = f"{work_dir}/new_rollups"
    storage.conform(ops.rollup_all(readings, stored=True, strategy="cascade"), schemas.ROLLUPS).write.parquet(staged)
    new = spark.read.schema(schemas.ROLLUPS).parquet(staged)
    found_path = f"{work_dir}/conflicts"
    ops.append_conflicts(new, storage.read_rollups_if_any(spark, table)).write.parquet(found_path)
    found = spark.read.parquet(found_path)
    if found.isEmpty():
        storage.append_rollups(new, table)
    return found


def _fan_out(complete: DataFrame, units, cutoff) -> DataFrame:
    """Each reading once per unit, for buckets that are not over before ``cutoff``."""
    ts = F.col("timestamp_rx")
    pairs = F.array(*[F.when(ts >= timefn.bucket_start(cutoff, u), F.struct(
        F.lit(u).alias("batch"), timefn.bucket_start(ts, u).alias("timestamp_rx"))) for u in units])
    return complete.select(F.inline(F.array_compact(pairs)), *ops.GROUP_COLUMNS, "measure")


def merge_touched(
    spark: SparkSession,
    readings: DataFrame,
    store: str,
    cutoff,
    work_dir: str,
    units=timefn.STANDARD_UNITS,
) -> DataFrame:
    """Recompute the buckets touched by readings received at or after ``cutoff``.

    A touched bucket is a (unit, bucket start) pair holding a new complete
    reading.  Its stored rows are replaced by its rollup over all complete
    readings, old and new; every other stored row stays exactly as stored.
    Only the (batch, period) partitions holding touched buckets are
    rewritten, and a rerun with the same input changes nothing.  Returns
    the store after the merge.
    """
    units = timefn.check_units(units)
    complete = drop_incomplete(readings)
    ts, since = F.col("timestamp_rx"), F.lit(cutoff).cast("timestamp")
    touched_path = f"{work_dir}/touched"
    (
        _fan_out(complete.where(ts >= since), units, since)
        .select("batch", "timestamp_rx")
        .distinct()
        .withColumn(storage.PERIOD, storage.period_of(F.col("batch"), ts))
        .write.parquet(touched_path)
    )
    touched = spark.read.parquet(touched_path)
    first = touched.agg(F.min("timestamp_rx")).first()[0]
    if first is None:
        return storage.read_store(spark, store)
    keys = touched.select("batch", "timestamp_rx")
    periods = touched.select("batch", storage.PERIOD).distinct()
    # Only readings received from the earliest touched bucket on can fall
    # into a touched bucket; the bound reaches the scan as a pushed filter.
    # They are aggregated before untouched buckets are dropped by the join.
    recent = _fan_out(complete.where(ts >= F.lit(first)), units, since)
    groups = recent.groupBy("timestamp_rx", *ops.GROUP_COLUMNS, "batch").agg(*ops.measure_aggregates())
    recomputed = groups.join(keys, ["batch", "timestamp_rx"], "left_semi")
    stored = storage.read_store(spark, store, with_period=True).join(periods, ["batch", storage.PERIOD], "left_semi")
    kept = stored.join(keys, ["batch", "timestamp_rx"], "left_anti").select(*schemas.ROLLUP_COLUMNS)
    parts_path = f"{work_dir}/partitions"
    rewritten = storage.conform(ops.rollup_columns(recomputed, stored=True), schemas.ROLLUPS).unionByName(
        storage.conform(kept, schemas.ROLLUPS)
    )
    rewritten.write.parquet(parts_path)
    storage.write_store(spark.read.schema(schemas.ROLLUPS).parquet(parts_path), store)
    return storage.read_store(spark, store)
