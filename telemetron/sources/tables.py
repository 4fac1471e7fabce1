"""Batch readers for the stored tables, always with their declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetron import schemas


def table_path(folder: str, name: str) -> str:
    """Where table ``name`` lives in a tables folder (a file or a folder of files)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the schema declared for it.

    A declared schema skips footer inference and keeps the column types
    fixed; Catalyst still prunes columns and pushes filters into the scan.
    """
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(folder, name))


def readings(spark: SparkSession, folder: str) -> DataFrame:
    """Stored flat readings."""
    return read_table(spark, folder, "readings")


def rollups(spark: SparkSession, folder: str) -> DataFrame:
    """The stored rollup table."""
    return read_table(spark, folder, "rollups")


def messages(spark: SparkSession, folder: str) -> DataFrame:
    """The raw relay message table."""
    return read_table(spark, folder, "messages")


def edge_configs(spark: SparkSession, folder: str) -> DataFrame:
    """Edge-node configuration files, one row per file."""
    return read_table(spark, folder, "edge_configs")


def fetch_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The log of fetch calls to the rollup API."""
    return read_table(spark, folder, "fetch_requests")


def message_lines(spark: SparkSession, path: str) -> DataFrame:
    """Replay raw relay text files, one message per line, as a message table.

    ``msg_id`` is a 64-bit hash of the file name and the line's position
    in the read, stable when a task is retried; ``received_at`` and
    ``relay_topic`` are not known from plain text.
    """
    lines = spark.read.text(path)
    return lines.select(
        F.xxhash64(F.input_file_name(), F.monotonically_increasing_id()).alias("msg_id"),
        F.lit(None).cast("timestamp").alias("received_at"),
        F.lit(None).cast("string").alias("relay_topic"),
        F.col("value"),
    )
