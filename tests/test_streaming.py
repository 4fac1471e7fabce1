"""Streaming ingest equals batch decoding, survives restarts, and live rollups converge."""

from __future__ import annotations

import duckdb
import pyarrow.parquet as pq
import pytest

from helpers import assert_same_rows, rows
from telemetron import schemas
from telemetron.operators import decode, rollup
from telemetron.plans import storage
from telemetron.sources import tables
from telemetron.sources.catalog import device_catalog
from telemetron.streaming import jobs as streams


@pytest.fixture()
def message_files(spark, odd, scratch):
    """The odd message table cut into five files, in msg_id order."""
    import os

    folder = f"{scratch}/incoming"
    os.makedirs(folder)
    table = pq.read_table(f"{odd}/messages.parquet").sort_by("msg_id")
    step = (table.num_rows + 4) // 5
    for i in range(5):
        pq.write_table(table.slice(i * step, step), f"{folder}/part-{i}.parquet")
    return folder


def test_ingest_survives_stop_and_restart(spark, odd, scratch, message_files):
    out, cp = f"{scratch}/readings", f"{scratch}/cp"
    q = streams.ingest_readings(streams.message_stream(spark, message_files, max_files_per_trigger=2), out, cp)
    q.awaitTermination()
    first = storage.read_readings(spark, out).count()
    # A restart with no new files adds nothing; rows match the batch decode.
    q = streams.ingest_readings(streams.message_stream(spark, message_files, max_files_per_trigger=1), out, cp)
    q.awaitTermination()
    got = rows(storage.read_readings(spark, out))
    assert len(got) == first
    expected = rows(decode.readings_from_messages(tables.messages(spark, odd)))
    assert_same_rows(got, expected)


def test_ingest_resumes_after_partial_run(spark, odd, scratch, message_files):
    import os
    import shutil

    half = f"{scratch}/half"
    os.makedirs(half)
    names = sorted(os.listdir(message_files))
    for n in names[:2]:
        shutil.copy(f"{message_files}/{n}", half)
    out, cp = f"{scratch}/readings", f"{scratch}/cp"
    streams.ingest_readings(streams.message_stream(spark, half), out, cp).awaitTermination()
    for n in names[2:]:
        shutil.copy(f"{message_files}/{n}", half)
    streams.ingest_readings(streams.message_stream(spark, half), out, cp).awaitTermination()
    expected = rows(decode.readings_from_messages(tables.messages(spark, odd)))
    assert_same_rows(rows(storage.read_readings(spark, out)), expected)


def test_group_ingest(spark, odd, scratch, message_files):
    out = f"{scratch}/group"
    for per_trigger in (2, 1):
        streams.ingest_group(streams.message_stream(spark, message_files, max_files_per_trigger=per_trigger),
                             "dairy_chill_line", out, f"{scratch}/cp").awaitTermination()
    kept = decode.select_group_messages(tables.messages(spark, odd), "dairy_chill_line")
    assert_same_rows(rows(storage.read_readings(spark, out)), rows(decode.readings_from_messages(kept)))


def test_enrich_stream_equals_batch(spark, odd, scratch, message_files):
    from telemetron.operators import enrich

    catalog = device_catalog(tables.edge_configs(spark, odd))
    out = f"{scratch}/enriched"
    for per_trigger in (2, 3):
        streams.enrich_stream(streams.message_stream(spark, message_files, max_files_per_trigger=per_trigger),
                              catalog, out, f"{scratch}/cp").awaitTermination()
    expected = enrich.enrich(decode.readings_from_messages(tables.messages(spark, odd)), catalog)
    assert_same_rows(rows(spark.read.parquet(out)), rows(expected))


def test_live_rollups_converge_to_batch_rollup(spark, odd, scratch, message_files):
    updates, cp = f"{scratch}/updates", f"{scratch}/cp"
    stream = streams.message_stream(spark, message_files, max_files_per_trigger=1)
    streams.live_rollups(stream, updates, cp, ("minute", "hour")).awaitTermination()
    # Restarting over the same files counts nothing twice.
    streams.live_rollups(streams.message_stream(spark, message_files), updates, cp, ("minute", "hour")).awaitTermination()
    got = rows(streams.current_rollups(spark, updates))
    readings = decode.readings_from_messages(tables.messages(spark, odd))
    assert_same_rows(got, rows(rollup.rollup(readings, ["minute", "hour"])))


def test_live_rollup_table_converges_and_survives_restart(spark, odd, scratch, message_files):
    table, cp = f"{scratch}/live", f"{scratch}/cp"
    streams.live_rollups(streams.message_stream(spark, message_files, max_files_per_trigger=1), table, cp,
                         ("minute", "hour"), sink="table").awaitTermination()
    streams.live_rollups(streams.message_stream(spark, message_files), table, cp, ("minute", "hour"),
                         sink="table").awaitTermination()
    got = rows(streams.current_table(spark, table))
    readings = decode.readings_from_messages(tables.messages(spark, odd))
    assert_same_rows(got, rows(rollup.rollup(readings, ["minute", "hour"])))
    # A retried last micro-batch merges the same changes again and changes nothing.
    import os

    last = max(int(d.split("=")[1]) for d in os.listdir(f"{table}/_epochs"))
    before = rows(streams.current_table(spark, table))
    spark.read.parquet(f"{table}/_epochs/epoch={last}/changed").drop("period").write.parquet(f"{scratch}/replay")
    streams.merge_live_updates(spark.read.parquet(f"{scratch}/replay"), table, last)
    assert_same_rows(rows(streams.current_table(spark, table)), before)


def test_live_table_stores_only_changes_beside_itself(spark, scratch):
    import datetime as dt
    import os

    def merge(epoch, *groups):
        made = [(dt.datetime(2026, 1, day), device, "t", "d", top, top, top, "u", "hour") for day, device, top in groups]
        streams.merge_live_updates(spark.createDataFrame(made, streams.LIVE_ROLLUPS), f"{scratch}/live", epoch)
        return sorted((r.timestamp_rx.day, r.device_name, r.mean_measure) for r in streams.current_table(spark, f"{scratch}/live").collect())

    assert merge(0, (1, "a", 1.0), (2, "a", 1.0), (2, "b", 1.0)) == [(1, "a", 1.0), (2, "a", 1.0), (2, "b", 1.0)]
    untouched = os.listdir(f"{scratch}/live/batch=hour/period=2026-01-01")
    assert merge(1, (2, "b", 0.5), (3, "c", 2.0)) == [(1, "a", 1.0), (2, "a", 1.0), (2, "b", 0.5), (3, "c", 2.0)]
    assert os.listdir(f"{scratch}/live/batch=hour/period=2026-01-01") == untouched
    assert os.listdir(f"{scratch}/live/_epochs/epoch=1") == ["changed"]
