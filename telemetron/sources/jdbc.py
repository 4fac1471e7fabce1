"""Relational-database storage for readings and rollups through Spark's JDBC source.

Writes declare the storage column types (text columns as VARCHAR(255), so
equality filters and indexes work on every database) and reads split the
table into parallel ranges of a numeric or time column.  Streams append
each micro-batch inside ``foreachBatch``; because a retried batch is
written again, JDBC delivery is at-least-once, while the Parquet sinks are
exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemetron import schemas
from telemetron.operators import decode
from telemetron.plans import storage

READING_COLUMN_TYPES = (
    "timestamp TIMESTAMP, timestamp_rx TIMESTAMP, topic VARCHAR(255), device_name VARCHAR(255), "
    "device_type VARCHAR(255), description VARCHAR(255), measure FLOAT, unit VARCHAR(255)"
)
ROLLUP_COLUMN_TYPES = (
    "timestamp_rx TIMESTAMP, device_name VARCHAR(255), device_type VARCHAR(255), description VARCHAR(255), "
    "maximum_measure FLOAT, mean_measure FLOAT, minimum_measure FLOAT, unit VARCHAR(255), batch VARCHAR(255)"
)


def write_readings(readings: DataFrame, url: str, table: str, properties: dict, mode: str = "append") -> None:
    """Append (or overwrite) readings with storage column types."""
    (
        storage.conform(readings, schemas.READINGS)
        .write.mode(mode)
        .option("createTableColumnTypes", READING_COLUMN_TYPES)
        .option("batchsize", properties.get("batchsize", "10000"))
        .jdbc(url, table, properties=properties)
    )


def replace_rollups(rollups: DataFrame, url: str, table: str, properties: dict) -> None:
    """Empty the rollup table and write all granularities in one job.

    ``truncate`` keeps the table definition (and grants) while emptying it.
    """
    (
        storage.conform(rollups, schemas.ROLLUPS)
        .write.mode("overwrite")
        .option("truncate", "true")
        .option("createTableColumnTypes", ROLLUP_COLUMN_TYPES)
        .jdbc(url, table, properties=properties)
    )


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict,
    column: str,
    lower,
    upper,
    partitions: int,
    schema=None,
) -> DataFrame:
    """Read a table split into ``partitions`` parallel ranges of ``column``.

    The bounds only set the stride; rows outside them still land in the
    first or last range, so nothing is lost.
    """
    df = spark.read.jdbc(
        url,
        table,
        column=column,
        lowerBound=lower,
        upperBound=upper,
        numPartitions=partitions,
        properties=properties,
    )
    return storage.conform(df, schema) if schema is not None else df


def stream_readings_to_table(messages: DataFrame, url: str, table: str, properties: dict, checkpoint: str,
                             interval: str = "1 second"):
    """Continuous ingest that appends decoded readings to a database table."""
    def append(batch: DataFrame, epoch_id: int) -> None:
        write_readings(batch, url, table, properties)

    return (
        decode.readings_from_messages(messages)
        .writeStream.option("checkpointLocation", checkpoint)
        .trigger(processingTime=interval)
        .foreachBatch(append)
        .start()
    )
