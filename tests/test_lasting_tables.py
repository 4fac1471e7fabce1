"""Tables that streams append to while they are merged, and attributes as of a reading's time."""

import datetime as dt
import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from helpers import assert_same_rows, rows
from telemetron import schemas
from telemetron.operators import decode, enrich, partials, rollup
from telemetron.plans import partial_store, readings_store
from telemetron.sources import tables
from telemetron.streaming import jobs as streams


def test_streams_add_each_batch_once(spark, odd, scratch):
    spark.read.parquet(f"{odd}/messages.parquet").repartition(3).write.parquet(f"{scratch}/in")
    store = partial_store.partial_store(spark, f"{scratch}/store")
    table = readings_store.readings_table(spark, f"{scratch}/readings")
    for per_trigger in (1, 3):  # the second run finds nothing new
        messages = streams.message_stream(spark, f"{scratch}/in", max_files_per_trigger=per_trigger)
        streams.add_to_partials(messages, store, f"{scratch}/partials").awaitTermination()
        streams.append_to_table(messages.select("value"), table, f"{scratch}/appends").awaitTermination()
    assert len(store.version().deliveries) == len(table.version().deliveries) == 1 and len(table.version().parts) == 3
    # Without its checkpoint a stream is a new one; with it, a repeated last batch is known by its number.
    (last,) = table.version().deliveries
    stream, number = last.split("/")
    assert not readings_store.append(table, table.rows(), number, stream)
    readings = decode.readings_from_messages(tables.messages(spark, odd))
    assert_same_rows(rows(table.rows()), rows(readings))
    columns = [*partials.KEY, "maximum_measure", "minimum_measure"]
    assert_same_rows(rows(partial_store.stored_rollups(store).select(columns)),
                     rows(rollup.rollup(readings, ["minute", "hour"]).select(columns)))


def test_compacted_files_cover_their_own_times(spark, odd, scratch):
    given = spark.read.schema(schemas.READINGS).parquet(f"{odd}/readings.parquet")
    table = readings_store.readings_table(spark, f"{scratch}/readings")
    for i in range(4):
        readings_store.append(table, given.where(F.pmod(F.xxhash64(*given.columns), F.lit(4)) == i), str(i))
    before = table.rows()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert readings_store.compact(table, 4) == 4 and readings_store.compact(table, 4) == 0
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert_same_rows(rows(table.rows()), rows(given))
    assert_same_rows(rows(before), rows(given))  # a reader of the version before still finds its files
    column, spans = schemas.READINGS.fieldNames().index("timestamp_rx"), []
    for file in table.rows().inputFiles():
        values = pq.read_table(file.removeprefix("file://"), columns=["timestamp_rx"])["timestamp_rx"].drop_null().to_pylist()
        if values:
            spans.append((min(values), max(values)))
    spans.sort()
    assert column >= 0 and len(spans) > 2 and all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))
    assert table.remove_replaced() == 4 and table.unused_folders() == []
    assert_same_rows(rows(table.rows()), rows(given))


def test_attributes_as_of(spark):
    random.seed(6)
    start = dt.datetime(2026, 1, 1)
    at = lambda: start + dt.timedelta(hours=random.randint(0, 90))
    births = [(i, random.choice("abc"), at(), random.choice(["t", None]), f"text{i}", "C") for i in range(40)]
    readings = [(100 + i, 0, random.choice("abcd"), at(), 1.5) for i in range(200)]
    readings += [(400 + i, 0, "a", start + dt.timedelta(hours=91, seconds=i), 2.5) for i in range(300)]  # a busy device
    made = spark.createDataFrame(births, "msg_id long, device_name string, announced_at timestamp, device_type string, "
                                         "description string, unit string")
    given = spark.createDataFrame(readings, "msg_id long, metric_index int, device_name string, timestamp_rx timestamp, measure float")
    want = []
    for r in readings:
        known = [b for b in births if b[1] == r[2] and b[2] <= r[3]]
        last = max(known, key=lambda b: (b[2], b[0]), default=(None,) * 6)
        want.append((*r, *last[2:]))
    assert_same_rows(rows(enrich.attributes_as_of(given, made)), want)
    assert_same_rows(rows(enrich.attributes_as_of(given, made.limit(0))), [(*r, None, None, None, None) for r in readings])


def test_births_announce_the_last_value_of_each_attribute(spark):
    def text(kind, metrics, device="/D1"):
        listed = ", ".join("{'name': '%s', 'value': '%s'}" % m for m in metrics)
        return '{"data": ["spBv1.0/g/%s/e%s", "{\'timestamp_rx\': 1000, \'metrics\': [%s]}"]}' % (kind, device, listed)

    messages = [(1, text("DBIRTH", [("unit", "C"), ("unit", "K"), ("device_type", "t")])), (2, text("DDATA", [("unit", "C")])),
                (3, text("DBIRTH", [("unit", "C")], "")), (4, text("DBIRTH", [])), (5, "oops")]
    found = decode.device_births(spark.createDataFrame(messages, "msg_id long, value string")).collect()
    assert sorted((r.msg_id, r.device_name, r.device_type, r.description, r.unit) for r in found) == [
        (1, "D1", "t", None, "K"), (4, "D1", None, None, None)]
