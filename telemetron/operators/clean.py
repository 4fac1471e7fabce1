"""Row filters that prepare readings and rollups for the rollup and for storage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetron import schemas

# Longest text a storage column holds, in Unicode code points.
MAX_TEXT = 255


def is_complete(columns=schemas.READING_COLUMNS) -> Column:
    """No null among the reading columns and a measure that is not NaN.

    Infinities, empty strings and odd device times stay: the rollup can use
    them.  The null checks reach the Parquet scan as pushed filters.
    """
    cond = F.lit(True)
    for name in columns:
        cond = cond & F.col(name).isNotNull()
    return cond & ~F.isnan(F.col("measure"))


def drop_incomplete(readings: DataFrame) -> DataFrame:
    """Readings the rollup can use, all columns unchanged, repeats kept."""
    return readings.where(is_complete())


def fits_storage(columns) -> Column:
    """Each text column is null or at most ``MAX_TEXT`` code points long."""
    cond = F.lit(True)
    for name in columns:
        col = F.col(name)
        cond = cond & (col.isNull() | (F.char_length(col) <= MAX_TEXT))
    return cond


READING_TEXT = ("topic", "device_name", "device_type", "description", "unit")
ROLLUP_TEXT = ("device_name", "device_type", "description", "unit", "batch")
