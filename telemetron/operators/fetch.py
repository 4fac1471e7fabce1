"""Serve stored rollups by granularity, as rows or as API JSON records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetron import schemas
from telemetron.functions import timefn

NOT_FOUND = "Data not found."
NOT_FOUND_JSON = '{"Error":"Data not found."}'


def fetch_rows(stored: DataFrame, granularity: str) -> DataFrame:
    """Stored rows whose batch equals the lower-cased argument, repeats kept.

    No trimming or other normalization; on a table partitioned by batch the
    equality prunes every other partition.
    """
    return stored.where(F.col("batch") == F.lit(granularity.lower()))


def api_record() -> Column:
    """JSON object of a rollup row with the nine upper-case API keys.

    TIMESTAMP_RX becomes an HTTP date in GMT and nulls are written as null.
    Measures are written as doubles, so that they equal the stored 32-bit
    values at whatever precision a client reads them.
    """
    def value(name: str) -> Column:
        return F.col(name).cast("double") if name.endswith("_measure") else F.col(name)

    record = F.struct(
        timefn.http_date(F.col("timestamp_rx")).alias("TIMESTAMP_RX"),
        *[value(c).alias(c.upper()) for c in schemas.ROLLUP_COLUMNS[1:]],
    )
    return F.to_json(record, {"ignoreNullFields": "false"})


def to_api_json(rows: DataFrame) -> DataFrame:
    """One API record per rollup row."""
    return rows.select(api_record().alias("json"))


def fetch_json(stored: DataFrame, granularity: str) -> DataFrame:
    """API records of one granularity; no row when nothing matches."""
    return to_api_json(fetch_rows(stored, granularity))


def fetch_granularity(stored: DataFrame, granularity: str) -> DataFrame:
    """API records of one granularity, or one not-found error object.

    The error row comes from counting at most one matching record (a
    global aggregate always yields one row), so the answer is decided
    inside the plan, with no round trip to the Spark driver and no scan past the first
    match.
    """
    records = fetch_json(stored, granularity)
    error = (
        records.limit(1)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") == 0)
        .select(F.lit(NOT_FOUND_JSON).alias("json"))
    )
    return records.unionByName(error)


def serve_requests(requests: DataFrame, stored: DataFrame) -> DataFrame:
    """Answer logged fetch requests: matching record count or the error text.

    Stored rows are first counted per batch (a handful of rows), then each
    request looks up its lower-cased batch.  Adaptive execution sees the
    tiny counted side at run time and broadcasts it, so the request log is
    never shuffled, however skewed its batches are.
    """
    counts = stored.groupBy("batch").agg(F.count(F.lit(1)).alias("records"))
    keyed = requests.select("request_id", F.lower(F.col("batch")).alias("batch"))
    joined = keyed.join(counts, "batch", "left")
    records = F.coalesce(F.col("records"), F.lit(0)).cast("long")
    return joined.select(
        "request_id",
        records.alias("records"),
        F.when(records == 0, F.lit(NOT_FOUND)).alias("error"),
    )
