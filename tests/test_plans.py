"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest

from telemetron.operators import decode, rollup
from telemetron.plans import jobs
from telemetron.sources import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF", "MapInArrow", "FlatMapCoGroupsInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_all_granularities_share_one_scan_and_one_shuffle(spark, sf01):
    text = plan(rollup.rollup_all(tables.readings(spark, sf01)))
    assert text.count("FileScan parquet") == 1
    assert len(re.findall(r"Exchange hashpartitioning", text)) == 1
    assert "partial_max" in text or "partial_avg" in text
    assert "PushedFilters: [IsNotNull(timestamp), IsNotNull(timestamp_rx)" in text


def test_whole_tables_are_rolled_up_without_a_row_for_each_unit(spark, sf01):
    for job in (jobs.rollup_all, jobs.rollup_key_conflicts):
        first, *fanned = plan(job(spark, sf01)).split("Generate inline")
        assert "HashAggregate" in first and len(fanned) == 1
        assert "HashAggregate" in fanned[0].split("FileScan")[0]  # days are fanned out, not readings


def test_whole_tables_are_rolled_up_without_a_row_for_each_unit(spark, sf01):
    for job in (jobs.rollup_all, jobs.rollup_key_conflicts):
        first, *fanned = plan(job(spark, str(sf01))).split("Generate inline")
        assert "HashAggregate" in first and len(fanned) == 1
        assert "HashAggregate" in fanned[0].split("FileScan")[0]  # days are fanned out, not readings


def test_each_wire_layer_is_parsed_once(spark, sf01):
    for df in (decode.decode_readings(tables.messages(spark, sf01)),
               decode.decode_malformed(tables.messages(spark, sf01)),
               decode.select_group_messages(tables.messages(spark, sf01), "freezer_hall_a")):
        text = plan(df)
        assert text.count("from_json(ArrayType(StructType(StructField(data,") == 1
        assert text.count("from_json(StructField(timestamp,StringType") <= 1
        assert text.count("from_json(StructField(device_type,") <= 1


def test_fetch_reads_one_partition(spark, scratch, sf01):
    from telemetron.plans import storage

    storage.write_rollups(tables.rollups(spark, sf01), scratch)
    text = plan(storage.read_rollup_batch(spark, scratch, "HOUR"))
    assert "PartitionFilters: [isnotnull(batch" in text and "(batch#" in text and "= hour)" in text


@pytest.mark.parametrize("name", ["rollup_all", "decode_readings", "enrich_readings", "serve_fetch_requests",
                                  "fetch_granularity", "rollup_key_conflicts", "store_key_conflicts",
                                  "encode_messages", "device_catalog_entries", "rollup_zoned_day"])
def test_no_python_in_plans(spark, sf01, name):
    text = plan(getattr(jobs, name)(spark, sf01))
    assert not any(node in text for node in PYTHON_NODES)


def test_small_catalog_is_broadcast(spark, sf01):
    text = plan(jobs.enrich_readings(spark, sf01))
    assert "BroadcastHashJoin" in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_filtered_readings_parse_each_value_once(spark, sf01):
    readings = decode.readings_from_messages(tables.messages(spark, sf01))
    text = plan(readings.where("measure > 1 and device_name = 'x' and unit is not null"))
    assert text.count("from_json(StructField(device_type,") == 1
