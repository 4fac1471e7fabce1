"""Continuous ingest of relay messages with Structured Streaming.

Every job reads messages as a stream with a declared schema, decodes each
micro-batch with the same operators as the batch jobs, and checkpoints its
progress: after a stop it resumes where it left off, adding no row twice
and losing none.  A bad message becomes a null-filled row, never an error.
File sinks commit each micro-batch atomically, so readers only ever see
whole batches.  Micro-batches with no new messages are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from telemetron import schemas
from telemetron.functions import timefn
from telemetron.operators import alarms, decode, enrich, rollup
from telemetron.operators.clean import drop_incomplete
from telemetron.plans import partial_store, readings_store, storage
from telemetron.plans.snapshots import SnapshotTable
from telemetron.sources import tables

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def message_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Relay messages arriving as Parquet files in ``folder``.

    ``max_files_per_trigger`` splits a backlog into micro-batches.  Any other
    streaming DataFrame with ``msg_id`` and ``value``
    columns (a Kafka topic, for instance) can be passed to the jobs below.
    """
    reader = spark.readStream.schema(schemas.MESSAGES).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def replayed_messages(spark: SparkSession, folder: str, files_per_batch: int = 64) -> DataFrame:
    """The message table of a tables folder as a stream, ``files_per_batch`` files at a time.

    A file stream watches a folder: a table stored as one file is picked
    out of the tables folder by name, a table stored as a folder of files
    is watched itself.
    """
    table = tables.table_path(folder, "messages")
    file = spark.read.schema(schemas.MESSAGES).parquet(table).select(F.input_file_name()).first()
    if file and file[0].rstrip("/").endswith("/messages.parquet"):
        return message_stream(spark, folder, "messages.parquet", files_per_batch)
    return message_stream(spark, table, max_files_per_trigger=files_per_batch)


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def _keep_state_in_rocksdb(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    # Counting the groups for the progress report would look up each one again before it is stored.
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "false")


def ingest_readings(
    messages: DataFrame,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 second",
) -> StreamingQuery:
    """Decode every message into readings and append them to ``table``."""
    readings = decode.readings_from_messages(messages)
    writer = readings.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start(table)


def append_readings(
    messages: DataFrame,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Decode every message and append its readings to a table that may hold earlier rows.

    Only the ``value`` column of ``messages`` is needed.  Each micro-batch has
    its own folder inside the table, named for the stream and the batch, so a
    batch that is retried after a stop replaces its own rows and no others.
    ``storage.read_readings`` reads the whole table.
    """
    def append(batch: DataFrame, epoch_id: int) -> None:
        stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        storage.write_readings(batch, f"{table}/stream-{stream}/{epoch_id}", mode="overwrite")

    writer = (
        decode.readings_from_messages(messages)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(append)
    )
    return _trigger(writer, available_now, interval).start()


def ingest_once(
    messages: DataFrame,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Decode and append each distinct message text once, however late it is delivered again.

    The digests of all texts seen are kept as streaming state in RocksDB and
    outlast a restart, so the state grows by some 40 bytes for each distinct
    text.  Texts are spread over tasks by digest, whatever topic or device they
    come from.
    """
    _keep_state_in_rocksdb(messages.sparkSession)
    digest = F.unhex(F.sha2(F.col("value").cast("binary"), 256))
    first = messages.select("value", digest.alias("digest")).dropDuplicates(["digest"]).select("value")
    return append_readings(first, table, checkpoint, available_now, interval)


def ingest_group(
    messages: DataFrame,
    group: str,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 second",
) -> StreamingQuery:
    """Ingest only the messages whose topic names Sparkplug group ``group``.

    The envelope is parsed first and the group test runs on it, so the
    payloads of other groups are never decoded.
    """
    enveloped = decode.envelopes(messages, "value")
    kept = enveloped.where(decode.in_group(F.col("topic"), group)).select("msg_id", "value")
    return ingest_readings(kept, table, checkpoint, available_now, interval)


def enrich_stream(
    messages: DataFrame,
    catalog: DataFrame,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 second",
    broadcast_bytes: int | None = enrich.DEFAULT_BROADCAST_BYTES,
) -> StreamingQuery:
    """Decode messages and attach the static device catalog as they arrive.

    The stream-static left join keeps every decoded row; the catalog is
    read once and broadcast when its measured size allows.
    """
    enriched = enrich.enrich(decode.readings_from_messages(messages), catalog, broadcast_bytes)
    writer = enriched.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start(table)


def live_rollups(
    messages: DataFrame,
    updates: str,
    checkpoint: str,
    units=("minute", "hour"),
    available_now: bool = True,
    interval: str = "1 second",
    rocksdb_state: bool = True,
    sink: str = "log",
) -> StreamingQuery:
    """Keep per-device rollups of ``units`` up to date as messages arrive.

    A stateful aggregation in update mode holds (sum, count, max, min) per
    group.  No reading is dropped for lateness, so a late reading still
    lands in the bucket of its receive time; the state therefore keeps
    every group ever seen, and ``rocksdb_state`` (the default) keeps it in
    the RocksDB state store, on local disk with changelog checkpoints,
    rather than on the JVM heap.  The store is fixed when a query first
    starts from a checkpoint.

    With ``sink="log"`` each micro-batch writes the groups it changed to
    ``updates/epoch=N`` (cheap to write; ``current_rollups`` reads the
    latest version of every group).  With ``sink="table"`` each
    micro-batch merges its changed groups into a compact table at
    ``updates`` partitioned by (batch, period), rewriting only the folders
    it touches (``current_table`` reads it).  Both replace their own
    staging if a batch is retried, so a retry changes nothing.
    """
    units = timefn.check_units(units)
    if sink not in ("log", "table"):
        raise ValueError(f"unknown live rollup sink {sink!r}")
    if rocksdb_state:
        _keep_state_in_rocksdb(messages.sparkSession)
    complete = drop_incomplete(decode.readings_from_messages(messages))
    state = rollup.rollup_complete(complete, units)

    def write_epoch(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{updates}/epoch={epoch_id}")

    def merge_epoch(batch: DataFrame, epoch_id: int) -> None:
        merge_live_updates(batch, updates, epoch_id)

    writer = (
        state.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_epoch if sink == "log" else merge_epoch)
    )
    return _trigger(writer, available_now, interval).start()


def append_to_table(
    messages: DataFrame,
    table: SnapshotTable,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Decode every message and append its readings to a table that may be compacted meanwhile.

    A micro-batch that is retried after a stop is appended once.
    """
    def append(batch: DataFrame, epoch_id: int) -> None:
        stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        readings_store.append(table, batch, str(epoch_id), stream)

    writer = (
        decode.readings_from_messages(messages)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(append)
    )
    return _trigger(writer, available_now, interval).start()


def add_to_partials(
    messages: DataFrame,
    store: SnapshotTable,
    checkpoint: str,
    units=("minute", "hour"),
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Keep rollups of ``units`` current by adding each micro-batch to a store of partials.

    Nothing but the progress of the stream is kept between micro-batches, so
    its state doesn't grow with the groups seen.  The store remembers the last
    micro-batch; one that is retried after a stop counts once.  Late readings
    count in the bucket of their receive time, however old.  Read the result
    with ``partial_store.stored_rollups``.
    """
    units = timefn.check_units(units)

    def add(batch: DataFrame, epoch_id: int) -> None:
        stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        partial_store.add_readings(store, batch, str(epoch_id), units, stream)

    writer = (
        decode.readings_from_messages(messages)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(add)
    )
    return _trigger(writer, available_now, interval).start()


def watch_ranges(
    messages: DataFrame,
    ranges: DataFrame,
    store: SnapshotTable,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Keep alarms current for devices that leave their configured range while messages arrive.

    ``ranges`` comes from ``alarms.alarm_ranges``, and ``store`` is a table of
    ``alarms.SCHEMA``.  ``alarms.alarms(store.rows())`` gives the alarms as of the
    last micro-batch: late readings correct them, and redelivered messages or a
    retried micro-batch change nothing.
    """
    def add(batch: DataFrame, epoch_id: int) -> None:
        stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        store.add(alarms.checked_times(batch, ranges), str(epoch_id), stream)
        store.merge(alarms.combined)

    writer = (
        decode.readings_from_messages(messages)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(add)
    )
    return _trigger(writer, available_now, interval).start()


LIVE_ROLLUP_KEY = ("timestamp_rx", "device_name", "device_type", "description", "unit", "batch")
LIVE_ROLLUPS = T.StructType(
    [f if f.name != "mean_measure" else T.StructField("mean_measure", T.DoubleType()) for f in schemas.ROLLUPS.fields]
)
_LIVE_TABLE = T.StructType(LIVE_ROLLUPS.fields + [T.StructField(storage.PERIOD, T.StringType())])
#: Tasks that may merge one folder of the live table at a time, and so the files that it has at most.
FOLDER_SHARES = 8


def merge_live_updates(batch: DataFrame, table: str, epoch_id: int) -> None:
    """Merge one micro-batch of changed groups into the live rollup table.

    The changed rows replace their groups' rows; every other row of the
    touched (batch, period) folders is kept, and no other folder is read.
    Old and new rows are shuffled once, by folder and by ``FOLDER_SHARES``
    shares of each, and written once.  The changed rows are first stored under
    the table's hidden ``_epochs`` folder, which readers skip.
    """
    spark = batch.sparkSession
    stage = f"{table}/_epochs/epoch={epoch_id}"
    with_period = batch.select(*LIVE_ROLLUPS.fieldNames()).withColumn(
        storage.PERIOD, storage.period_of(F.col("batch"), F.col("timestamp_rx"))
    )
    with_period.write.mode("overwrite").parquet(f"{stage}/changed")
    changed = spark.read.schema(_LIVE_TABLE).parquet(f"{stage}/changed")
    folder = F.concat_ws("/", "batch", storage.PERIOD)
    touched = [row[0] for row in changed.select(folder).distinct().collect()]
    current = spark.read.schema(_LIVE_TABLE).option("basePath", table).parquet(table).where(folder.isin(touched))
    versions = current.withColumn("_new", F.lit(0)).unionByName(changed.withColumn("_new", F.lit(1)))
    share = F.pmod(F.xxhash64(*LIVE_ROLLUP_KEY), F.lit(FOLDER_SHARES))
    dealt = versions.withColumn("_share", share).repartition("batch", storage.PERIOD, "_share")
    measures = ("maximum_measure", "mean_measure", "minimum_measure")
    latest = dealt.groupBy(*LIVE_ROLLUP_KEY, storage.PERIOD, "_share").agg(*[F.max_by(m, "_new").alias(m) for m in measures])
    storage.replace_periods(latest.select(*_LIVE_TABLE.fieldNames()), table)


def current_table(spark: SparkSession, table: str) -> DataFrame:
    """Current live rollups kept by ``sink="table"``."""
    rows = spark.read.schema(_LIVE_TABLE).option("basePath", table).parquet(table)
    return rows.select(*LIVE_ROLLUPS.fieldNames())


def current_rollups(spark: SparkSession, updates: str) -> DataFrame:
    """Latest version of every live rollup group written so far."""
    row_schema = "timestamp_rx TIMESTAMP, device_name STRING, device_type STRING, description STRING, " \
        "maximum_measure FLOAT, mean_measure DOUBLE, minimum_measure FLOAT, unit STRING, batch STRING, epoch LONG"
    versions = spark.read.schema(row_schema).option("basePath", updates).parquet(updates)
    values = F.struct("maximum_measure", "mean_measure", "minimum_measure")
    latest = versions.groupBy(*LIVE_ROLLUP_KEY).agg(F.max_by(values, F.col("epoch")).alias("_v"))
    return latest.select(
        "timestamp_rx",
        "device_name",
        "device_type",
        "description",
        F.col("_v.maximum_measure").alias("maximum_measure"),
        F.col("_v.mean_measure").alias("mean_measure"),
        F.col("_v.minimum_measure").alias("minimum_measure"),
        "unit",
        "batch",
    )
