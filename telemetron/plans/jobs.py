"""Runnable jobs over a folder of telemetry tables.

Each function takes a SparkSession and the folder holding ``messages``,
``readings``, ``edge_configs``, ``rollups`` and ``fetch_requests`` (one
Parquet file each) and returns a DataFrame.  Jobs that write tables or run
streams put their output in a fresh folder under the shared checkpoint root
(``spark.checkpoint.dir``) and return what they read back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetron import schemas, session
from telemetron.functions import timefn
from telemetron.operators import alarms, audit, clean, decode, encode, enrich, fetch, monitor, rollup
from telemetron.plans import partial_store, rollup_store, storage
from telemetron.plans.snapshots import SnapshotTable
from telemetron.sources import catalog as catalog_source
from telemetron.sources import tables
from telemetron.streaming import jobs as streams

DEFAULT_GROUP = "freezer_hall_a"
DEFAULT_ZONE = "Europe/Berlin"


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    session.use_utc(spark)
    return tables.readings(spark, folder)


def _rollups(spark: SparkSession, folder: str) -> DataFrame:
    session.use_utc(spark)
    return tables.rollups(spark, folder)


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    session.use_utc(spark)
    return tables.messages(spark, folder)


def _catalog(spark: SparkSession, folder: str) -> DataFrame:
    return catalog_source.device_catalog(tables.edge_configs(spark, folder))


# -- readings and rollups ------------------------------------------------------


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Readings the rollup can use: no null column, measure not NaN."""
    return clean.drop_incomplete(_readings(spark, folder))


def rollup_unit(spark: SparkSession, folder: str, unit: str) -> DataFrame:
    """Per-device max / mean / min for one granularity of receive time."""
    return rollup.rollup(_readings(spark, folder), [unit])


def rollup_second(spark: SparkSession, folder: str) -> DataFrame:
    """Per-device max / mean / min per second of receive time."""
    return rollup_unit(spark, folder, "second")


def rollup_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Per-device max / mean / min per minute of receive time."""
    return rollup_unit(spark, folder, "minute")


def rollup_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Per-device max / mean / min per hour of receive time."""
    return rollup_unit(spark, folder, "hour")


def rollup_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per-device max / mean / min per UTC day of receive time."""
    return rollup_unit(spark, folder, "day")


def rollup_week(spark: SparkSession, folder: str) -> DataFrame:
    """Per-device max / mean / min per week (Monday start) of receive time."""
    return rollup_unit(spark, folder, "week")


def rollup_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per-device max / mean / min per month of receive time."""
    return rollup_unit(spark, folder, "month")


def rollup_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Per-device max / mean / min per quarter of receive time."""
    return rollup_unit(spark, folder, "quarter")


def rollup_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per-device max / mean / min per year of receive time."""
    return rollup_unit(spark, folder, "year")


def rollup_all(spark: SparkSession, folder: str) -> DataFrame:
    """Six granularities, second to year, from one scan and one shuffle."""
    return rollup.rollup_all(_readings(spark, folder), strategy="cascade")


def rollup_union(spark: SparkSession, folder: str) -> DataFrame:
    """The six one-granularity rollups stacked (UNION ALL by name).

    Same rows as ``rollup_all``, which computes them in one pass; this
    form runs each granularity on its own and serves as the cross-check.
    """
    readings = _readings(spark, folder)
    return rollup.stack(*[rollup.rollup(readings, [unit]) for unit in timefn.STANDARD_UNITS])


def rollup_zoned_day(spark: SparkSession, folder: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Daily rollup with days following ``zone``'s wall clock."""
    return rollup.rollup(_readings(spark, folder), ["day"], zone=zone)


def rollup_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Keys (bucket, device, granularity) the six-granularity rollup repeats."""
    return rollup.key_conflicts(rollup.rollup_all(_readings(spark, folder), strategy="cascade"))


def store_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Keys of a new six-granularity rollup already present in the stored table."""
    new = rollup.rollup_all(_readings(spark, folder), strategy="cascade")
    return rollup.store_conflicts(new, tables.rollups(spark, folder))


def rollups_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Audit of stored rollup keys held by more than one row."""
    return rollup.duplicate_keys(_rollups(spark, folder))


def rollup_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Groups whose stored rollup is missing, left over or differs from the readings."""
    return audit.reconcile(_readings(spark, folder), tables.rollups(spark, folder))


def rollups_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rollups with unique keys; contradictory rows go to a rejected folder."""
    out = session.new_run_dir(spark, "repaired-rollups")
    versions = audit.distinct_versions(_rollups(spark, folder))
    storage.write_split(versions, F.col("versions") == 1, out)
    return storage.read_split(spark, out, schemas.ROLLUPS)


# -- data flow -----------------------------------------------------------------


def delivery_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Typical and worst delivery delay per day and edge node."""
    return monitor.delivery_delays(_readings(spark, folder))


def device_silences(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of more than a day in which a device sent nothing."""
    return monitor.device_silences(_readings(spark, folder))


def time_weighted_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily mean per device and unit, each value weighted by how long it held."""
    return monitor.time_weighted_means(_readings(spark, folder))


def fleet_status(spark: SparkSession, folder: str) -> DataFrame:
    """Every configured or reporting device with its place, last value and whether that is in range."""
    return monitor.fleet_status(_readings(spark, folder), _catalog(spark, folder))


# -- serving -------------------------------------------------------------------


def fetch_rows(spark: SparkSession, folder: str, granularity: str = "HOUR") -> DataFrame:
    """Stored rollups of one granularity (matched lower-cased), as rows."""
    return fetch.fetch_rows(_rollups(spark, folder), granularity)


def fetch_json(spark: SparkSession, folder: str, granularity: str = "day") -> DataFrame:
    """Stored rollups of one granularity as API JSON records; none when nothing matches."""
    return fetch.fetch_json(_rollups(spark, folder), granularity)


def fetch_granularity(spark: SparkSession, folder: str, granularity: str = "hour") -> DataFrame:
    """API JSON records of one granularity, or the single not-found error object."""
    return fetch.fetch_granularity(_rollups(spark, folder), granularity)


def serve_fetch_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Record count (or the not-found error) for every logged fetch request."""
    return fetch.serve_requests(tables.fetch_requests(spark, folder), _rollups(spark, folder))


def export_rollups_json(spark: SparkSession, folder: str) -> DataFrame:
    """Export stored rollups as JSON lines, one folder per granularity."""
    out = session.new_run_dir(spark, "export")
    storage.export_json(_rollups(spark, folder), out)
    return storage.read_export(spark, out)


def rollups_partitioned_write(spark: SparkSession, folder: str, granularity: str = "minute") -> DataFrame:
    """Store rollups partitioned by batch and read one granularity back."""
    out = session.new_run_dir(spark, "rollups")
    storage.write_rollups(_rollups(spark, folder), out)
    return storage.read_rollup_batch(spark, out, granularity)


# -- decoding and encoding -------------------------------------------------------


def decode_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Topic and payload text of every relay message."""
    return decode.decode_envelope(_messages(spark, folder))


def decode_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Publish time, sequence number, receive time and metric count per message."""
    return decode.decode_payload(_messages(spark, folder))


def decode_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """One row per metric of every readable payload, with its raw fields."""
    return decode.decode_metrics(_messages(spark, folder))


def decode_metric_value(spark: SparkSession, folder: str) -> DataFrame:
    """Device type, description, measure and unit packed in each metric value."""
    return decode.decode_metric_value(_messages(spark, folder))


def decode_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Flat readings, one per metric, keeping partial and undecodable messages."""
    return decode.decode_readings(_messages(spark, folder))


def decode_malformed(spark: SparkSession, folder: str) -> DataFrame:
    """Relay messages that cannot be decoded at all."""
    return decode.decode_malformed(_messages(spark, folder))


def epoch_to_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Device and receive times of every metric as guarded timestamps."""
    return decode.epoch_to_timestamp(_messages(spark, folder))


def topic_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Namespace, group, message type, edge node and device of every topic."""
    return decode.topic_parts(_messages(spark, folder))


def select_group_messages(spark: SparkSession, folder: str, group: str = DEFAULT_GROUP) -> DataFrame:
    """Messages of one Sparkplug group, as its relay topic receives them."""
    return decode.select_group_messages(_messages(spark, folder), group)


def encode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Relay text for every complete, finite reading; decodes back to it."""
    return encode.encode_readings(_readings(spark, folder))


def wrap_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Strict JSON envelope around each decodable topic and payload."""
    return encode.wrap_envelopes(decode.envelopes(_messages(spark, folder)))


# -- device catalog --------------------------------------------------------------


def device_catalog_entries(spark: SparkSession, folder: str) -> DataFrame:
    """One row per device configured in the edge-node files."""
    return _catalog(spark, folder)


def enrich_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading with its catalog attributes (null for unknown devices)."""
    return enrich.enrich(_readings(spark, folder), _catalog(spark, folder))


def enrich_unmatched(spark: SparkSession, folder: str) -> DataFrame:
    """Devices that send readings but have no catalog entry."""
    return enrich.unmatched_devices(_readings(spark, folder), _catalog(spark, folder))


def device_range_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Per device and UTC day, complete readings outside the configured range."""
    return enrich.range_violations(_readings(spark, folder), _catalog(spark, folder))


# -- storage -----------------------------------------------------------------------


def conform_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings whose text fits storage; the rest go to a rejected folder."""
    out = session.new_run_dir(spark, "conformed-readings")
    storage.split_by_storage_limits(_readings(spark, folder), clean.READING_TEXT, out)
    return storage.read_split(spark, out, schemas.READINGS)


def conform_rollups(spark: SparkSession, folder: str) -> DataFrame:
    """Six-granularity rollup in stored types; over-long text is rejected."""
    out = session.new_run_dir(spark, "conformed-rollups")
    rows = storage.conform(rollup.rollup_all(_readings(spark, folder), stored=True, strategy="cascade"), schemas.ROLLUPS)
    storage.split_by_storage_limits(rows, clean.ROLLUP_TEXT, out)
    return storage.read_split(spark, out, schemas.ROLLUPS)


def readings_parquet_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write readings with the declared schema (twice, overwriting) and read back."""
    out = session.new_run_dir(spark, "readings")
    readings = _readings(spark, folder)
    storage.write_readings(readings, out)
    storage.write_readings(readings, out, mode="overwrite")
    return storage.read_readings(spark, out)


def ingest_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the whole message table once into a readings table."""
    out = session.new_run_dir(spark, "replay")
    storage.write_readings(decode.readings_from_messages(_messages(spark, folder)), out)
    return storage.read_readings(spark, out)


def ingest_to_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Messages to stored readings to stored six-granularity rollups."""
    out = session.new_run_dir(spark, "ingest-rollup")
    storage.write_readings(decode.readings_from_messages(_messages(spark, folder)), f"{out}/readings")
    readings = storage.read_readings(spark, f"{out}/readings")
    return rollup_store.run_rollup(spark, readings, f"{out}/rollups")


def rollup_run(spark: SparkSession, folder: str, units=timefn.STANDARD_UNITS) -> DataFrame:
    """Idempotent batch rollup run into a batch-partitioned rollup table."""
    units = timefn.check_units(units)
    out = session.new_run_dir(spark, "rollup-run")
    return rollup_store.run_rollup(spark, _readings(spark, folder), out, units)


# -- streaming -----------------------------------------------------------------------


def _stream(spark: SparkSession, folder: str) -> DataFrame:
    session.use_utc(spark)
    return streams.replayed_messages(spark, folder)


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the message table through continuous ingest; return the table."""
    out = session.new_run_dir(spark, "ingest-stream")
    stream = _stream(spark, folder)
    _await(streams.ingest_readings(stream, f"{out}/readings", f"{out}/checkpoint"))
    return storage.read_readings(spark, f"{out}/readings")


def ingest_once(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the message table into a readings table that no redelivery adds to."""
    out = session.new_run_dir(spark, "ingest-once")
    _await(streams.ingest_once(_stream(spark, folder), f"{out}/readings", f"{out}/checkpoint"))
    return storage.read_readings(spark, f"{out}/readings")


def range_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """Times at which a device left its configured range and returned, kept while messages stream in."""
    out = session.new_run_dir(spark, "range-alarms")
    stream = _stream(spark, folder)
    alarms.alarm_ranges(_catalog(spark, folder)).write.parquet(f"{out}/ranges")
    store = SnapshotTable(spark, f"{out}/times", alarms.SCHEMA)
    _await(streams.watch_ranges(stream, spark.read.parquet(f"{out}/ranges"), store, f"{out}/checkpoint"))
    return alarms.alarms(store.rows())


def ingest_stream_group(spark: SparkSession, folder: str, group: str = DEFAULT_GROUP) -> DataFrame:
    """Continuous ingest of one Sparkplug group's messages."""
    out = session.new_run_dir(spark, "ingest-group")
    stream = _stream(spark, folder)
    _await(streams.ingest_group(stream, group, f"{out}/readings", f"{out}/checkpoint"))
    return storage.read_readings(spark, f"{out}/readings")


def enrich_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Continuous ingest that attaches the static device catalog."""
    out = session.new_run_dir(spark, "enrich-stream")
    stream = _stream(spark, folder)
    _await(streams.enrich_stream(stream, _catalog(spark, folder), f"{out}/enriched", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/enriched")


def stream_rollup_live(spark: SparkSession, folder: str, units=("minute", "hour")) -> DataFrame:
    """Live minute and hour rollups kept current while messages stream in."""
    out = session.new_run_dir(spark, "live-rollup")
    stream = _stream(spark, folder)
    _await(streams.live_rollups(stream, f"{out}/updates", f"{out}/checkpoint", units))
    return streams.current_rollups(spark, f"{out}/updates")


def stream_rollup_table(spark: SparkSession, folder: str, units=("minute", "hour")) -> DataFrame:
    """Live minute and hour rollups in a compact table that every micro-batch merges into."""
    out = session.new_run_dir(spark, "live-table")
    stream = _stream(spark, folder)
    _await(streams.live_rollups(stream, f"{out}/table", f"{out}/checkpoint", units, sink="table"))
    return storage.conform(streams.current_table(spark, f"{out}/table"), schemas.ROLLUPS)


def stream_rollup_partials(spark: SparkSession, folder: str, units=("minute", "hour")) -> DataFrame:
    """Live minute and hour rollups from a store to which every micro-batch adds its partial results."""
    out = session.new_run_dir(spark, "live-partials")
    store = partial_store.partial_store(spark, f"{out}/store")
    _await(streams.add_to_partials(_stream(spark, folder), store, f"{out}/checkpoint", units))
    return partial_store.stored_rollups(store)


def attributes_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading with the attributes that its device had announced by then."""
    out = session.new_run_dir(spark, "as-of")
    messages = _messages(spark, folder)
    readings = decode.decode_readings(messages).where(
        "device_name is not null and timestamp_rx is not null and measure is not null").select(
        "msg_id", "metric_index", "device_name", "timestamp_rx", "measure")
    readings.write.parquet(f"{out}/readings")
    decode.device_births(messages).write.parquet(f"{out}/births")
    return enrich.attributes_as_of(spark.read.parquet(f"{out}/readings"), spark.read.parquet(f"{out}/births"))
