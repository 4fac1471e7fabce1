"""Storage of readings and rollups as Parquet tables.

Rollup tables are partitioned by ``batch`` (granularity), so a fetch of one
granularity reads one folder and a rerun replaces whole granularities with
dynamic partition overwrite.  The incremental store is additionally
partitioned by a coarse ``period`` of the bucket, so a merge rewrites only
the periods that new readings touch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from telemetron import schemas
from telemetron.operators import clean, fetch

PERIOD = "period"


def conform(df: DataFrame, schema) -> DataFrame:
    """Select and cast the declared columns, in declared order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_readings(readings: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write readings with the declared schema; by default only to a new folder."""
    conform(readings, schemas.READINGS).write.mode(mode).parquet(path)


def read_readings(spark: SparkSession, path: str) -> DataFrame:
    """A readings table with its declared schema, including rows that streams appended in subfolders."""
    return spark.read.schema(schemas.READINGS).option("recursiveFileLookup", True).parquet(path)


def write_rollups(rollups: DataFrame, path: str) -> None:
    """Write rollups partitioned by batch, replacing only the batches written.

    Dynamic partition overwrite leaves every other granularity as it was,
    and writing the same rows again leaves the table unchanged.
    """
    (
        conform(rollups, schemas.ROLLUPS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(path)
    )


def append_rollups(rollups: DataFrame, path: str) -> None:
    """Append rollups to a batch-partitioned table (used behind the key check)."""
    conform(rollups, schemas.ROLLUPS).write.mode("append").partitionBy("batch").parquet(path)


def read_rollups(spark: SparkSession, path: str) -> DataFrame:
    """A batch-partitioned rollup table; ``batch`` stays text, never inferred."""
    return spark.read.schema(schemas.ROLLUPS).option("basePath", path).parquet(path)


def read_rollups_if_any(spark: SparkSession, path: str) -> DataFrame:
    """The rollup table at ``path``, or no rows when nothing was written there yet."""
    try:
        return read_rollups(spark, path)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        return spark.createDataFrame([], schemas.ROLLUPS)


def read_rollup_batch(spark: SparkSession, path: str, granularity: str) -> DataFrame:
    """One granularity through its partition alone (partition pruning)."""
    return fetch.fetch_rows(read_rollups(spark, path), granularity)


def export_json(stored: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write API JSON records as JSON lines, one folder per granularity."""
    records = stored.select("batch", fetch.api_record().alias("value"))
    records.write.mode(mode).partitionBy("batch").text(path)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Exported JSON records with the granularity of their folder."""
    return spark.read.schema("value STRING, batch STRING").text(path).select(
        "batch", F.col("value").alias("json")
    )


STATUS = "_status"


def split_by_storage_limits(df: DataFrame, text_columns, path: str, mode: str = "errorifexists") -> None:
    """Write rows that fit storage and rows that do not, in one pass.

    Rows are written unchanged under ``_status=accepted`` or
    ``_status=rejected``; a row is rejected when any of ``text_columns`` is
    longer than the column limit.
    """
    write_split(df, clean.fits_storage(text_columns), path, mode)


def write_split(df: DataFrame, accepted: Column, path: str, mode: str = "errorifexists") -> None:
    """Write the rows that meet ``accepted`` and the others to the two sides of a split."""
    status = F.when(accepted, F.lit("accepted")).otherwise(F.lit("rejected"))
    df.withColumn(STATUS, status).write.mode(mode).partitionBy(STATUS).parquet(path)


def read_split(spark: SparkSession, path: str, schema, side: str = "accepted") -> DataFrame:
    """Rows of one side of a split, read through its partition alone."""
    full = T.StructType(schema.fields + [T.StructField(STATUS, T.StringType())])
    rows = spark.read.schema(full).option("basePath", path).parquet(path)
    return rows.where(F.col(STATUS) == side).drop(STATUS)


# -- incremental store -------------------------------------------------------


def period_of(batch: Column, bucket: Column) -> Column:
    """Coarse storage period of a bucket: its day for sub-day units, its
    month for days and weeks, its year otherwise."""
    return (
        F.when(batch.isin("second", "minute", "hour"), F.date_format(bucket, "yyyy-MM-dd"))
        .when(batch.isin("day", "week"), F.date_format(bucket, "yyyy-MM"))
        .otherwise(F.date_format(bucket, "yyyy"))
    )


def write_periods(rows: DataFrame, path: str) -> None:
    """Replace the (batch, period) folders present in ``rows`` (which carry a
    ``period`` column), clustered by folder.

    Adaptive execution splits a folder's rows by size, so a large one is
    written by several tasks, even if one device sent all of them.
    """
    replace_periods(rows.hint("rebalance", "batch", PERIOD), path)


def replace_periods(rows: DataFrame, path: str) -> None:
    """Replace the (batch, period) folders present in ``rows``, written by the tasks that hold them.

    The folders change once all rows are written, so ``rows`` may be computed
    from the table itself.
    """
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch", PERIOD).parquet(path)


def write_store(rollups: DataFrame, path: str) -> None:
    """Write rollups into the incremental store layout (batch, period),
    replacing only the (batch, period) partitions present in ``rollups``.

    Rows are clustered by folder, as ``write_periods`` describes.
    """
    with_period = conform(rollups, schemas.ROLLUPS).withColumn(
        PERIOD, period_of(F.col("batch"), F.col("timestamp_rx"))
    )
    write_periods(with_period, path)


_STORE_SCHEMA = T.StructType(schemas.ROLLUPS.fields + [T.StructField(PERIOD, T.StringType())])


def read_store(spark: SparkSession, path: str, with_period: bool = False) -> DataFrame:
    """The whole incremental store, optionally with its period column."""
    df = spark.read.schema(_STORE_SCHEMA).option("basePath", path).parquet(path)
    return df if with_period else df.select(*schemas.ROLLUP_COLUMNS)


# -- catalog tables ------------------------------------------------------------


def create_tables(spark: SparkSession, location: str, database: str = "default") -> None:
    """Register the readings and rollup tables (Parquet) under ``location``.

    Existing tables are kept; rollups are partitioned by granularity.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {database}.readings ({schemas.READINGS.toDDL()}) "
        f"USING parquet LOCATION '{location}/readings'"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {database}.rollups ({schemas.ROLLUPS.toDDL()}) "
        f"USING parquet PARTITIONED BY (batch) LOCATION '{location}/rollups'"
    )


def empty_rollups(spark: SparkSession, table: str, units) -> None:
    """Leave no rows of the given granularities in a rollup table partitioned by ``batch``."""
    none = spark.createDataFrame([], T.StructType([f for f in schemas.ROLLUPS.fields if f.name != "batch"]))
    for unit in units:
        none.write.mode("overwrite").parquet(f"{table}/batch={unit}")


def drop_tables(spark: SparkSession, database: str = "default") -> None:
    """Unregister both tables; only ever called on explicit request.

    The tables are external (they name a location), so their files stay.
    """
    for table in ("readings", "rollups"):
        spark.sql(f"DROP TABLE IF EXISTS {database}.{table}")


def reset_tables(spark: SparkSession, location: str, database: str = "default") -> DataFrame:
    """Make both tables empty, in new folders under ``location``; only ever called on explicit request.

    The files of the earlier tables stay where they are.  Returns the row
    count of each table before and after.
    """
    names = ("readings", "rollups")

    def count(name: str) -> int:
        table = f"{database}.{name}"
        return spark.table(table).count() if spark.catalog.tableExists(table) else 0

    before = {name: count(name) for name in names}
    drop_tables(spark, database)
    create_tables(spark, f"{location}/{uuid.uuid4().hex[:12]}", database)
    return spark.createDataFrame([(name, before[name], count(name)) for name in names],
                                 "table_name STRING, rows_before LONG, rows_after LONG")
