"""Serving rollups as API records, and encoding readings back to relay text."""

from __future__ import annotations

import datetime as dt
import collections
import json

import numpy as np

import duckdb
from pyspark.sql import functions as F

from helpers import assert_same_rows, rows
from telemetron import schemas
from telemetron.operators import decode, encode, fetch
from telemetron.sources import tables

KEYS = {"TIMESTAMP_RX", "DEVICE_NAME", "DEVICE_TYPE", "DESCRIPTION", "MAXIMUM_MEASURE",
        "MEAN_MEASURE", "MINIMUM_MEASURE", "UNIT", "BATCH"}


def test_api_record_shape(spark):
    row = (dt.datetime(2025, 12, 25), "d", "t", None, 225.123, 1.5, -4.25, "°C", "day")
    df = spark.createDataFrame([row], schemas.ROLLUPS)
    obj = json.loads(fetch.fetch_json(df, "DAY").first()["json"])
    assert set(obj) == KEYS
    assert obj["TIMESTAMP_RX"] == "Thu, 25 Dec 2025 00:00:00 GMT"
    assert obj["DESCRIPTION"] is None and obj["UNIT"] == "°C"
    assert obj["MAXIMUM_MEASURE"] == 225.1230010986328 and obj["MINIMUM_MEASURE"] == -4.25


def test_fetch_not_found_gives_one_error_object(spark, odd):
    stored = tables.rollups(spark, odd)
    got = [json.loads(r["json"]) for r in fetch.fetch_granularity(stored, "fortnight").collect()]
    assert got == [{"Error": "Data not found."}]
    hour = fetch.fetch_granularity(stored, "HOUR")
    assert hour.count() == stored.where("batch = 'hour'").count() > 0
    assert all("Error" not in json.loads(r["json"]) for r in hour.collect())


def test_fetch_matches_lower_cased_argument_only(spark, odd):
    stored = tables.rollups(spark, odd)
    assert fetch.fetch_rows(stored, " hour").count() == 0
    assert fetch.fetch_rows(stored, "Hour").count() == stored.where("batch = 'hour'").count()
    assert fetch.fetch_json(stored, "fortnight").count() == 0


def test_fetch_records_equal_stored_values(spark, odd):
    stored = tables.rollups(spark, odd)
    records = [json.loads(r["json"]) for r in fetch.fetch_json(stored, "day").collect()]
    expected = stored.where("batch = 'day'").select(
        F.date_format("timestamp_rx", "EEE, dd MMM yyyy HH:mm:ss 'GMT'"), "device_name", "maximum_measure",
        "mean_measure", "minimum_measure").collect()
    # JSON carries the shortest decimal of each 32-bit float; compare as float32.
    f32 = np.float32
    got = [(o["TIMESTAMP_RX"], o["DEVICE_NAME"], f32(o["MAXIMUM_MEASURE"]), f32(o["MEAN_MEASURE"]),
            f32(o["MINIMUM_MEASURE"])) for o in records]
    assert collections.Counter(got) == collections.Counter(
        (a, b, f32(c), f32(d), f32(e)) for a, b, c, d, e in expected)


def test_serve_requests(spark):
    stored = spark.createDataFrame(
        [(dt.datetime(2025, 1, 1), "d", "t", "x", 1.0, 1.0, 1.0, "u", b) for b in ("hour", "hour", "day")],
        schemas.ROLLUPS)
    # Request log lines made up for the test.
    reqs = spark.createDataFrame(
        [(1, dt.datetime(2025, 1, 2), "HOUR"), (2, dt.datetime(2025, 1, 2), " hour"),
         (3, dt.datetime(2025, 1, 2), "hour%20"), (4, dt.datetime(2025, 1, 2), "ＨＯＵＲ"),
         (5, dt.datetime(2025, 1, 2), "day"), (6, dt.datetime(2025, 1, 2), "HOUR")],
        schemas.FETCH_REQUESTS)
    got = sorted(rows(fetch.serve_requests(reqs, stored)))
    nf = "Data not found."
    assert got == [(1, 2, None), (2, 0, nf), (3, 0, nf), (4, 0, nf), (5, 1, None), (6, 2, None)]


def test_encode_decode_round_trip(spark, odd):
    readings = tables.readings(spark, odd)
    encoded = encode.encode_readings(readings).withColumn("msg_id", F.monotonically_increasing_id())
    for r in encoded.limit(20).collect():
        outer = json.loads(r["value"])
        body = json.loads(outer["data"][1])
        json.loads(body["metrics"][0]["value"])
    decoded = decode.decode_readings(encoded)
    assert decoded.where("metric_index IS NULL OR metric_index <> 0").count() == 0
    finite = readings.where(
        " AND ".join(f"{c} IS NOT NULL" for c in schemas.READING_COLUMNS)
        + " AND NOT isnan(measure) AND abs(measure) <> double('inf')")
    assert_same_rows(rows(decoded.select(*schemas.READING_COLUMNS)), rows(finite))


def test_wrap_envelope_round_trip(spark, odd):
    messages = tables.messages(spark, odd)
    wrapped = encode.wrap_envelopes(decode.envelopes(messages))
    for r in wrapped.limit(50).collect():
        data = json.loads(r["value"])["data"]
        assert len(data) == 2 and all(isinstance(x, str) for x in data)
    again = decode.decode_envelope(wrapped)
    original = decode.decode_envelope(messages).where("topic IS NOT NULL AND payload IS NOT NULL")
    assert_same_rows(rows(again), rows(original))


def test_catalog_sorts_ranges_and_skips_bad_files(spark):
    doc = {"mqtt": {"host": "h", "port": 1}, "mqtt_spb_entity_devices": {
        "configuration": {"spb_group_name": "g", "spb_eon_name": "e"},
        "devices": {
            "a": {"attributes": {"device_id": "a", "device_type": "t", "unit": "°C", "description": "x"}, "range": [5, 3]},
            "b": {"attributes": {"device_id": "b"}, "range": [1]},
            "c": {"attributes": {"device_id": "c"}},
            "d": {"attributes": {"device_id": "d"}, "range": ["1", 2]},
        }}}
    # Configuration files made up for the test: pretty-printed, escaped, broken.
    docs = [(1, "p", json.dumps(doc, indent=2, ensure_ascii=False)), (2, "q", "[1, 2]"), (3, "r", "{oops")]
    from telemetron.sources.catalog import device_catalog

    got = {r["device_key"]: r for r in device_catalog(spark.createDataFrame(docs, schemas.EDGE_CONFIGS)).collect()}
    assert set(got) == {"a", "b", "c", "d"}
    assert (got["a"]["range_low"], got["a"]["range_high"], got["a"]["unit"], got["a"]["group_name"]) == (3.0, 5.0, "°C", "g")
    assert all(got[k]["range_low"] is None and got[k]["range_high"] is None for k in "bcd")


def test_enrich_keeps_unknown_devices_and_repeats(spark, odd):
    from telemetron.operators import enrich
    from telemetron.sources.catalog import device_catalog

    readings = tables.readings(spark, odd)
    catalog = device_catalog(tables.edge_configs(spark, odd))
    for threshold in (None, 0, 1 << 30):
        assert enrich.enrich(readings, catalog, threshold).count() == readings.count()
    doubled = catalog.unionByName(catalog)
    matched = readings.join(catalog.select(F.col("device_id").alias("device_name")).distinct(), "device_name").count()
    assert enrich.enrich(readings, doubled).count() == readings.count() + matched


def test_unmatched_devices(spark, odd):
    from telemetron.operators import enrich
    from telemetron.sources.catalog import device_catalog

    readings = tables.readings(spark, odd)
    catalog = device_catalog(tables.edge_configs(spark, odd)).where("device_id <> 'VT-9000001'")
    got = rows(enrich.unmatched_devices(readings, catalog))
    expected = duckdb.sql(f"SELECT device_name, count(*) FROM '{odd}/readings.parquet' "
                          "WHERE device_name = 'VT-9000001' GROUP BY 1").fetchall()
    assert got == expected


def test_catalog_file_cut_after_its_devices_gives_no_rows(spark):
    from telemetron.sources.catalog import device_catalog

    doc = json.dumps({"mqtt_spb_entity_devices": {"configuration": {"spb_group_name": "g", "spb_eon_name": "e"},
                      "devices": {"a": {"attributes": {"device_id": "a"}, "range": [1, 2]}}},
                      "miscellaneous": {"interval_ms": 100, "verbose": True}})
    # Configuration texts made up for the test: one whole, one cut off, one with a bare word.
    docs = [(1, "p", doc), (2, "q", doc[:-8]), (3, "r", doc.replace("true", "True"))]
    got = [r["config_id"] for r in device_catalog(spark.createDataFrame(docs, schemas.EDGE_CONFIGS)).collect()]
    assert got == [1]


def test_enrich_without_broadcast_splits_a_hot_device(spark, odd):
    from pyspark.sql import functions as F

    from telemetron.operators import enrich
    from telemetron.sources.catalog import device_catalog

    readings = tables.readings(spark, odd)
    hot = readings.where(F.col("device_name") == "VT-9000001")
    # One device holding over a third of the rows.
    skewed = readings.unionByName(hot).unionByName(hot).unionByName(hot)
    catalog = device_catalog(tables.edge_configs(spark, odd))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = enrich.enrich(skewed, catalog, broadcast_bytes=None)
        assert len(joined.collect()) == skewed.count()
        final = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in final and "skew=true" in final
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
