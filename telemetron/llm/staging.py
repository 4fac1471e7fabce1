"""Intermediate tables in the shared folder of the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetron.session import new_run_dir


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and return that table.

    This cuts lineage: a lost executor costs a reread of Parquet files instead
    of the work before them.  It also gives Spark the true size of the table,
    so that later joins broadcast it only when it is small.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame, name: str) -> DataFrame:
    """A staged copy of ``docs`` as columns ``row`` and ``doc``.

    ``row`` is a unique long that stays the same in every later read, also
    when ids are null or repeated.  ``doc`` is a struct of all input columns,
    so no input column can clash with a column that an operator adds.
    """
    return stage(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), name)
