"""Texts that are almost, but not quite, what a column promises."""

from __future__ import annotations

import json
import struct

import pytest
from pyspark.sql import functions as F

from telemetron import schemas
from telemetron.functions import timefn, wire
from telemetron.operators import enrich, fetch
from telemetron.plans import rollup_store
from telemetron.sources import catalog


@pytest.mark.parametrize("text, data", [
    ('{"data": ["a", "b"]}', ["a", "b"]),
    ('{"data": ["a"]}', ["a"]),
    ('{"data": [1, "b"]}', None),
    ('{"data": [{"k": 1}, "b"]}', None),
    ('{"data": ["a"]}{"data": ["b"]}', None),
    ('{"data": ["a"]},{"data": ["b"]}', None),
    ('{"data": ["a", "b"]}] junk', None),
    ('{"data": ["a"]}, {"data": [0]}] junk', None),
    ('{"data": ["a"]} \n', ["a"]),
    ('{"data": ["a"], "x": NaN}', None),
    ("{'data': ['a']}", None),
    ("null", None),
    ("", None),
    (None, None),
])
def test_envelope_is_one_object_with_strings(spark, text, data):
    row = spark.createDataFrame([(text,)], "value string").select(wire.envelope_data(F.col("value"))).first()
    assert row[0] == data


def test_time_with_a_newline_is_no_integer(spark):
    rows = spark.createDataFrame([("1000",), ("1000\n",), ("+1000",)], "t string").select(
        timefn.epoch_ms_to_timestamp(F.col("t")).isNotNull())
    assert [r[0] for r in rows.collect()] == [True, False, True]


def _config(bounds):
    device = {"attributes": {"device_id": "d", "device_type": "t", "unit": "u", "description": "x"}, "range": bounds}
    return json.dumps({"mqtt_spb_entity_devices": {
        "configuration": {"spb_group_name": "g", "spb_eon_name": "e"}, "devices": {"d": device}}})


def test_configurations_are_strict_json(spark):
    good = _config([10.1, -5])
    docs = [(1, good), (2, good.replace('"', "'")), (3, good.replace("10.1", "NaN")), (4, "[]")]
    found = catalog.device_catalog(spark.createDataFrame(docs, "config_id long, doc string")).collect()
    assert [(r.config_id, r.range_low, r.range_high) for r in found] == [(1, -5.0, 10.1)]


def test_measure_at_its_bound_is_in_range(spark):
    import datetime as dt

    at = dt.datetime(2026, 1, 1)
    rows = [(at, at, "t", "d", "t", "x", m, "u") for m in (10.1, -5.0, 10.2, 99.0)]
    known = catalog.device_catalog(spark.createDataFrame([(1, _config([10.1, -5]))], "config_id long, doc string"))
    r = enrich.range_violations(spark.createDataFrame(rows, schemas.READINGS), known).first()
    assert (r.readings, r.out_of_range, round(r.lowest_measure, 3), r.highest_measure) == (4, 2, 10.2, 99.0)


def test_json_measures_equal_the_stored_floats(spark):
    row = spark.createDataFrame([(None, "d", "t", "x", 225.123, 0.1, -7.25, "u", "hour")], schemas.ROLLUPS)
    record = json.loads(fetch.to_api_json(row).first().json)
    for value, name in ((225.123, "MAXIMUM_MEASURE"), (0.1, "MEAN_MEASURE"), (-7.25, "MINIMUM_MEASURE")):
        assert record[name] == struct.unpack("f", struct.pack("f", value))[0]


def test_rerun_without_readings_leaves_no_stale_rollups(spark, sf001, scratch):
    from telemetron.sources import tables

    readings, table = tables.readings(spark, sf001).limit(500), f"{scratch}/rollups"
    assert rollup_store.run_rollup(spark, readings, table, ["hour", "day"]).count()
    assert rollup_store.run_rollup(spark, readings.where("false"), table, ["hour"]).count() == 0
    assert set(r.batch for r in spark.read.schema(schemas.ROLLUPS).parquet(table).select("batch").distinct().collect()) == {"day"}


@pytest.mark.parametrize("text, whole", [
    ("{'seq': '1'}", True), ('{"seq": "}]"} \n', True), ("{'seq': 'it\\'s'}", True), ("{}", True),
    ("{'seq': '1'} {'seq': '2'}", False), ("{'seq': '1'}, {'seq': '2'}", False), ("{'seq': '1'}{}", False),
    ("{'seq': '1'}] {}", False), ("{'seq': '1'} x}", False), ("{'seq': '1'}, 'x': {}", False), ("{'seq': '1'", False), ("", False),
])
def test_objects_end_with_the_text(spark, text, whole):
    read = wire.parse_payload(F.col("t"))
    row = spark.createDataFrame([(text,)], "t string").select(wire.payload_is_object(F.col("t"), read), wire.object_text(F.col("t"))).first()
    assert row == (whole, text if whole else None)
