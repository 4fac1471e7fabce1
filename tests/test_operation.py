"""Lasting tables, deliveries that count once, and alarms, each against a plain count."""

import itertools

from pyspark.sql import functions as F

from helpers import assert_same_rows, rows
from telemetron import operate
from telemetron.operators import alarms, decode, fetch, rollup
from telemetron.plans import jobs
from telemetron.plans.lasting import TelemetryTables
from telemetron.sources import catalog, message_log, tables
from telemetron.streaming import jobs as streams


def test_fresh_start_forgets_earlier_rows(spark, odd, scratch):
    messages = tables.messages(spark, odd)
    messages.repartition(3).write.parquet(f"{scratch}/in")
    message_log.write_logs(messages, f"{scratch}/logs/1")
    store = f"{scratch}/store"
    lasting = TelemetryTables(spark, store)
    lasting.readings.add(tables.readings(spark, odd), "old")
    lasting.rollups.add(tables.rollups(spark, odd), "old")
    wanted = rows(fetch.serve_requests(tables.fetch_requests(spark, odd), rollup.rollup_all(decode.readings_from_messages(messages))))
    for source in (["--messages", f"{scratch}/in"], ["--logs", f"{scratch}/logs"]):
        operate.main([store, "reset"])
        assert lasting.readings.rows().isEmpty() and lasting.rollups.rows().isEmpty()
        operate.main([store, "ingest", *source])
        operate.main([store, "ingest", *source])  # finds nothing new
        operate.main([store, "compact"])
        assert_same_rows(rows(lasting.readings.rows()), rows(decode.readings_from_messages(messages)))
        operate.main([store, "roll-up"])
        assert_same_rows(rows(lasting.answer(tables.fetch_requests(spark, odd))), wanted)
    before = lasting.rollups.rows().where("batch != 'day'").count()
    operate.main([store, "roll-up", "--units", "week"])
    assert lasting.rollups.rows().where("batch NOT IN ('day', 'week')").count() == before
    operate.main([store, "fetch", "week", "--output", f"{scratch}/week"])
    assert spark.read.text(f"{scratch}/week").count() == lasting.rollups.rows().where("batch = 'week'").count()


def test_redelivered_messages_count_once(spark, odd, scratch):
    messages = tables.messages(spark, odd)
    messages.repartition(3).write.parquet(f"{scratch}/in")
    expected = rows(decode.readings_from_messages(messages.select("value").distinct()))
    for again in range(2):
        stream = streams.message_stream(spark, f"{scratch}/in", max_files_per_trigger=1)
        streams.ingest_once(stream, f"{scratch}/readings", f"{scratch}/checkpoint").awaitTermination()
        assert_same_rows(rows(jobs.storage.read_readings(spark, f"{scratch}/readings")), expected)
        messages.write.mode("append").parquet(f"{scratch}/in")  # the whole stream once more


def counted_alarms(readings, ranges) -> list[tuple]:
    """Alarms found by walking over the receive times of each device."""
    found = []
    known = sorted((r for r in readings if r[0] in ranges), key=lambda r: r[:2])
    for device, group in itertools.groupby(known, key=lambda r: r[0]):
        low, high = ranges[device]
        current = None
        for at, same in itertools.groupby(group, key=lambda r: r[1]):
            out = [m for _, _, m in same if m < low or m > high]
            if out:
                current = current or [device, at, None, min(out), max(out)]
                current[3:] = min(current[3], *out), max(current[4], *out)
            elif current:
                current[2] = at
                found.append(tuple(current))
                current = None
        if current:
            found.append(tuple(current))
    return found
