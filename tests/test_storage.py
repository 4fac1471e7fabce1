"""Storage jobs: idempotent reruns, guarded appends, incremental merges, side outputs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, rows
from telemetron import schemas
from telemetron.operators import rollup
from telemetron.plans import rollup_store, storage
from telemetron.sources import tables


def table_rows(spark, path):
    return rows(storage.read_rollups(spark, path))


def test_rollup_run_is_idempotent_and_keeps_other_granularities(spark, odd, scratch):
    readings = tables.readings(spark, odd)
    table = f"{scratch}/rollups"
    written = rows(rollup_store.run_rollup(spark, readings, table, ["hour", "week"]))
    assert_same_rows(written, rows(rollup.rollup(readings, ["hour", "week"], stored=True)))
    rollup_store.run_rollup(spark, readings, table, ["day"])
    before = table_rows(spark, table)
    rollup_store.run_rollup(spark, readings, table, ["day"])
    rollup_store.run_rollup(spark, readings.where("device_name <> 'VT-9000001'"), table, ["hour"])
    after = table_rows(spark, table)
    batches = {r[8] for r in after}
    assert batches == {"hour", "week", "day"}
    assert_same_rows([r for r in after if r[8] != "hour"], [r for r in before if r[8] != "hour"])
    assert all(r[1] != "VT-9000001" for r in after if r[8] == "hour")


def test_rollup_run_rejects_unknown_unit_before_writing(spark, odd, scratch):
    with pytest.raises(ValueError):
        rollup_store.run_rollup(spark, tables.readings(spark, odd), f"{scratch}/never", ["hour", "hours"])
    assert rollup_store.run_rollup(spark, tables.readings(spark, odd), f"{scratch}/never", []).count() == 0
    with pytest.raises(Exception):
        spark.read.parquet(f"{scratch}/never").count()


def test_append_guarded(spark, odd, scratch):
    readings = tables.readings(spark, odd)
    store = f"{scratch}/store"
    clean = readings.where("device_name = 'VT-9000001'")
    conflicts = rollup_store.append_guarded(spark, clean, store, f"{scratch}/run1")
    inner = rollup.key_conflicts(rollup.rollup_all(clean)).count()
    assert conflicts.count() == inner
    if inner == 0:
        assert len(table_rows(spark, store)) == rollup.rollup_all(clean).count()
    before = table_rows(spark, store) if inner == 0 else []
    again = rollup_store.append_guarded(spark, clean, store, f"{scratch}/run2")
    if inner == 0:
        assert again.where("in_store = 0").count() == 0 and again.count() > 0
        assert_same_rows(table_rows(spark, store), before)


def test_append_guarded_appends_when_no_conflict(spark, scratch):
    t = dt.datetime(2024, 5, 1, 12)
    # Readings made up for the test: two devices, one unit each.
    new = spark.createDataFrame(
        [(t, t, "s/g/DDATA/e/a", "a", "x", "y", 1.0, "u"), (t, t, "s/g/DDATA/e/b", "b", "x", "y", 2.0, "u")],
        schemas.READINGS)
    store = f"{scratch}/store"
    old = spark.createDataFrame([(dt.datetime(2020, 1, 1), "a", "x", "y", 1.0, 1.0, 1.0, "u", "hour")], schemas.ROLLUPS)
    storage.append_rollups(old, store)
    assert rollup_store.append_guarded(spark, new, store, f"{scratch}/r1").count() == 0
    assert len(table_rows(spark, store)) == 1 + 12
    found = rows(rollup_store.append_guarded(spark, new, store, f"{scratch}/r2"))
    assert len(found) == 12 and all(r[3] == 1 and r[4] == 1 for r in found)
    assert len(table_rows(spark, store)) == 13


def test_merge_rewrites_touched_buckets_only_and_reruns_cleanly(spark, odd, scratch):
    readings = tables.readings(spark, odd)
    stored = tables.rollups(spark, odd)
    store = f"{scratch}/store"
    storage.write_store(stored, store)
    cutoff = "2026-01-10 12:30:00"
    merged = rows(rollup_store.merge_touched(spark, readings, store, cutoff, f"{scratch}/m1"))
    # Brute force: drop stored rows of touched pairs, add their full recompute.
    full = rollup.rollup_all(readings, stored=True)
    complete = readings.where(" AND ".join(f"{c} IS NOT NULL" for c in schemas.READING_COLUMNS) + " AND NOT isnan(measure)")
    new = complete.where(F.col("timestamp_rx") >= F.lit(cutoff).cast("timestamp"))
    touched = {(u, r[0]) for u in ("second", "minute", "hour", "day", "month", "year")
               for r in new.select(F.date_trunc(u, "timestamp_rx")).distinct().collect()}
    expected = [r for r in rows(stored) if (r[8], r[0]) not in touched]
    expected += [r for r in rows(full) if (r[8], r[0]) in touched]
    assert_same_rows(merged, expected)
    again = rows(rollup_store.merge_touched(spark, readings, store, cutoff, f"{scratch}/m2"))
    assert_same_rows(again, merged)


def test_split_by_storage_limits_writes_rejected_rows(spark, scratch):
    long_text = "é" * 255
    t = dt.datetime(2024, 1, 1)
    # Readings made up for the test, with text at and over the limit.
    data = [(t, t, "a", "d", "x", long_text, 1.0, "u"), (t, t, "a", "d", "x", long_text + "x", 2.0, "u"),
            (None, None, None, None, None, None, float("nan"), None)]
    df = spark.createDataFrame(data, schemas.READINGS)
    storage.split_by_storage_limits(df, ("topic", "device_name", "device_type", "description", "unit"), scratch)
    accepted = storage.read_split(spark, scratch, schemas.READINGS)
    rejected = storage.read_split(spark, scratch, schemas.READINGS, "rejected")
    assert sorted(r["measure"] for r in accepted.collect() if r["measure"] == r["measure"]) == [1.0]
    assert accepted.count() == 2
    assert [r["measure"] for r in rejected.collect()] == [2.0]


def test_partitioned_rollups_read_one_partition(spark, odd, scratch):
    storage.write_rollups(tables.rollups(spark, odd), scratch)
    minute = storage.read_rollup_batch(spark, scratch, "minute")
    plan = minute._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(batch" in plan and "minute" in plan
    assert_same_rows(rows(minute), rows(tables.rollups(spark, odd).where("batch = 'minute'")))
    assert_same_rows(table_rows(spark, scratch), rows(tables.rollups(spark, odd)))


def test_readings_round_trip_preserves_everything(spark, odd, scratch):
    readings = tables.readings(spark, odd)
    storage.write_readings(readings, scratch)
    with pytest.raises(Exception):
        storage.write_readings(readings, scratch)
    storage.write_readings(readings, scratch, mode="overwrite")
    back = storage.read_readings(spark, scratch)
    assert back.schema == schemas.READINGS
    assert_same_rows(rows(back), rows(readings))


def test_json_export_one_folder_per_granularity(spark, odd, scratch):
    import json
    import os

    stored = tables.rollups(spark, odd)
    storage.export_json(stored, scratch)
    batches = {r["batch"] for r in stored.select("batch").distinct().collect()}
    assert {d.split("=", 1)[1] for d in os.listdir(scratch) if d.startswith("batch=")} == batches
    back = storage.read_export(spark, scratch)
    assert back.count() == stored.count()
    for r in back.limit(30).collect():
        assert json.loads(r["json"])["BATCH"] == r["batch"]


def test_catalog_tables_round_trip(spark, odd, scratch):
    storage.create_tables(spark, scratch, "telemetry_test")
    storage.write_rollups(tables.rollups(spark, odd), f"{scratch}/rollups")
    storage.write_readings(tables.readings(spark, odd), f"{scratch}/readings")
    spark.sql("MSCK REPAIR TABLE telemetry_test.rollups")
    assert spark.table("telemetry_test.readings").count() == tables.readings(spark, odd).count()
    assert spark.sql("SELECT count(*) FROM telemetry_test.rollups WHERE batch = 'hour'").first()[0] == \
        tables.rollups(spark, odd).where("batch = 'hour'").count()
    storage.drop_tables(spark, "telemetry_test")
    assert not spark.catalog.tableExists("telemetry_test.rollups")
    assert storage.read_readings(spark, f"{scratch}/readings").count() > 0


def test_message_lines_replay(spark, odd, scratch):
    import os

    from telemetron.operators import decode

    os.makedirs(scratch)
    values = [r[0] for r in tables.messages(spark, odd).select("value").collect() if "\n" not in r[0]]
    with open(f"{scratch}/relay.txt", "w", encoding="utf-8") as f:
        f.write("\n".join(values) + "\n")
    replay = tables.message_lines(spark, f"{scratch}/relay.txt")
    assert replay.select("msg_id").distinct().count() == len(values)
    from_lines = rows(decode.readings_from_messages(replay))
    original = tables.messages(spark, odd).where(~tables.F.col("value").contains("\n"))
    assert_same_rows(from_lines, rows(decode.readings_from_messages(original)))
