"""Data-flow monitoring, rollup audits, and tables that outlive a job, on small made-up rows."""

import datetime as dt
import json

import pytest

from helpers import multiset, rows
from telemetron import schemas
from telemetron.operators import audit, monitor
from telemetron.plans import storage
from telemetron.sources.catalog import device_catalog
from telemetron.streaming import jobs as streams


def at(day, hour=0, minute=0, ms=0):
    return dt.datetime(2026, 1, day, hour, minute) + dt.timedelta(milliseconds=ms)


def reading(received, device="a", measure=1.0, sent=None, topic="spBv1.0/g/DDATA/n/a"):
    return (sent or received, received, topic, device, "t", "d", measure, "u")


def readings(spark, *found):
    return spark.createDataFrame(list(found), schemas.READINGS)


def test_delays_are_exact_percentiles(spark):
    late = [reading(at(2, 1), sent=at(2, 1, ms=-n)) for n in range(1, 21)]
    ahead = reading(at(3), sent=at(3, ms=5))
    no_node = reading(at(3), topic="spBv1.0/g/NDATA")
    got = rows(monitor.delivery_delays(readings(spark, *late, ahead, no_node, (None,) * 8)))
    assert sorted(got) == [(at(2), "g", "n", 20, 10, 19, 20), (at(3), "g", "n", 1, -5, -5, -5)]


def test_silences(spark):
    found = readings(
        spark, reading(at(1)), reading(at(2)), reading(at(2)), reading(at(3, 0, 1)), reading(at(3, 1)),
        reading(at(9), "b", float("nan")), reading(None, "c"), reading(at(30), None))
    assert sorted(rows(monitor.device_silences(found))) == [
        ("a", at(2), at(3, 0, 1), 86460), ("a", at(3, 1), None, 6 * 86400 - 3600)]


def test_reconcile_names_every_problem(spark):
    given = readings(spark, reading(at(1), measure=2.0), reading(at(2), measure=float("inf")))
    def row(day, top, mean, batch="day"):
        return (at(day), "a", "t", "d", top, mean, top, "u", batch)
    inf = float("inf")
    def problems(*stored):
        found = audit.reconcile(given, spark.createDataFrame(list(stored), schemas.ROLLUPS), ["day"])
        return sorted((r.timestamp_rx.day, r.problem, r.stored_rows) for r in found.collect())
    assert problems(row(1, 2.0, 2.001), row(1, 2.0, 2.0), row(2, inf, inf), row(1, 5.0, 5.0, "week")) == []
    assert problems(row(1, 2.0, 2.0), row(1, 2.0, 2.1), row(3, 1.0, 1.0)) == [
        (1, "different", 2), (2, "missing", 0), (3, "left over", 1)]
    assert problems(row(1, 2.0, None), row(2, inf, 3.0)) == [(1, "different", 1), (2, "different", 1)]


def test_versions_of_a_key(spark):
    def row(device, top):
        return (at(1), device, "t", "d", top, 1.0, 1.0, "u", "day")
    nan = float("nan")
    stored = [row("a", nan), row("a", nan), row("b", 0.0), row("b", -0.0), row("c", 1.0), row("c", 2.0), row("c", 2.0)]
    got = audit.distinct_versions(spark.createDataFrame(stored, schemas.ROLLUPS))
    assert sorted((r.device_name, r.versions) for r in got.collect()) == [("a", 1), ("b", 1), ("c", 2), ("c", 2)]


def test_stream_of_plain_text_appends_to_an_existing_table(spark, scratch):
    earlier = readings(spark, reading(at(1)), reading(at(1)), (None,) * 8)
    storage.write_readings(earlier, f"{scratch}/table")
    metrics = [{"name": "a", "timestamp": "1767225600000", "value": "{'measure': 2.5}"}]
    text = json.dumps({"data": ["spBv1.0/g/DDATA/n/a", str({"metrics": metrics})]})

    def run(*texts):
        spark.createDataFrame([(t,) for t in texts], "value STRING").write.mode("append").parquet(f"{scratch}/in")
        stream = spark.readStream.schema("value STRING").option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in")
        streams.append_readings(stream, f"{scratch}/table", f"{scratch}/progress").awaitTermination()
        return storage.read_readings(spark, f"{scratch}/table")

    first = run(text, text, "{oops")
    assert first.count() == 6 and first.where("measure = 2.5").count() == 2
    again = run(text)
    assert again.count() == 7 and again.where("measure = 2.5").count() == 3
    assert not multiset(rows(earlier)) - multiset(rows(again))


def test_reset_counts_rows_and_leaves_tables_empty(spark, scratch):
    database = "reset_test"
    storage.create_tables(spark, scratch, database)
    readings(spark, reading(at(1)), (None,) * 8).write.insertInto(f"{database}.readings")
    assert rows(storage.reset_tables(spark, scratch, database)) == [("readings", 2, 0), ("rollups", 0, 0)]
    assert rows(storage.reset_tables(spark, scratch, database)) == [("readings", 0, 0), ("rollups", 0, 0)]
    assert spark.table(f"{database}.rollups").columns == schemas.ROLLUPS.fieldNames()


@pytest.mark.parametrize("repeated", [False, True])
def test_catalog_has_one_entry_for_each_key(spark, repeated):
    device = '"k": {"attributes": {"unit": "%s"}}'
    devices = ", ".join([device % "old"] * repeated + [device % "new", device.replace("k", "m", 1) % "x"])
    doc = '{"mqtt_spb_entity_devices": {"devices": {%s}}}' % devices
    got = device_catalog(spark.createDataFrame([(1, "p", doc)], "config_id LONG, path STRING, doc STRING"))
    assert sorted((r.device_key, r.unit) for r in got.collect()) == [("k", "new"), ("m", "x")]
