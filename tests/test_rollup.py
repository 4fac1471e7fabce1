"""Rollups: bucket edges, rounding, metadata conflicts and laws over real tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, multiset, rows
from telemetron import schemas
from telemetron.functions import timefn
from telemetron.operators import rollup
from telemetron.sources import tables

T = dt.datetime


def readings_frame(spark, items):
    """items: (timestamp_rx, measure, overrides) with the other columns filled in."""
    base = dict(timestamp=T(2023, 3, 1, 10, 0, 0), topic="spBv1.0/ice_plant/DDATA/sensors/device_1",
                device_name="device_1", device_type="voltmeter", description="Compressor", unit="V")
    out = []
    for rx, measure, over in items:
        row = dict(base, timestamp_rx=rx, measure=measure)
        row.update(over)
        out.append(tuple(row[c] for c in schemas.READING_COLUMNS))
    return spark.createDataFrame(out, schemas.READINGS)


def small_case(spark):
    # Rows made up for the test: one device on 2023-03-01.
    return readings_frame(spark, [
        (T(2023, 3, 1, 10, 0, 0, 125000), 220.0, {}),
        (T(2023, 3, 1, 10, 0, 0, 900000), 221.5, {}),
        (T(2023, 3, 1, 10, 0, 59, 999000), 229.25, {}),
        (T(2023, 3, 1, 10, 1, 0), 225.0, {"timestamp": T(2023, 3, 1, 10, 0, 59, 990000)}),
        (T(2023, 3, 1, 10, 0, 0, 500000), 230.0, {"topic": None}),
        (T(2023, 3, 1, 10, 0, 0, 600000), float("nan"), {}),
    ])


def test_small_case_all_granularities(spark):
    got = rows(rollup.rollup_all(small_case(spark)).select(
        "batch", "timestamp_rx", "maximum_measure", "mean_measure", "minimum_measure"))
    expected = [
        ("second", T(2023, 3, 1, 10, 0, 0), 221.5, 220.75, 220.0),
        ("second", T(2023, 3, 1, 10, 0, 59), 229.25, 229.25, 229.25),
        ("second", T(2023, 3, 1, 10, 1, 0), 225.0, 225.0, 225.0),
        ("minute", T(2023, 3, 1, 10, 0), 229.25, 223.583, 220.0),
        ("minute", T(2023, 3, 1, 10, 1), 225.0, 225.0, 225.0),
        ("hour", T(2023, 3, 1, 10), 229.25, 223.938, 220.0),
        ("day", T(2023, 3, 1), 229.25, 223.938, 220.0),
        ("month", T(2023, 3, 1), 229.25, 223.938, 220.0),
        ("year", T(2023, 1, 1), 229.25, 223.938, 220.0),
    ]
    assert_same_rows(got, expected)


def test_negative_tie_rounds_away_from_zero(spark):
    df = readings_frame(spark, [(T(2023, 3, 1, 10), -15.0, {}), (T(2023, 3, 1, 10), -15.125, {})])
    assert rollup.rollup(df, ["hour"]).first()["mean_measure"] == -15.063


def test_unit_change_inside_bucket_is_a_key_conflict(spark):
    df = readings_frame(spark, [(T(2023, 3, 1, 10, 5), 1.0, {}), (T(2023, 3, 1, 10, 6), 2.0, {"unit": "kV"})])
    assert rollup.rollup(df, ["hour"]).count() == 2
    conflicts = rows(rollup.key_conflicts(rollup.rollup(df, ["hour"])))
    assert conflicts == [(T(2023, 3, 1, 10), "device_1", "hour", 2)]


@pytest.mark.parametrize("unit", timefn.STANDARD_UNITS)
def test_calendar_edges_split(spark, unit):
    df = readings_frame(spark, [(T(2023, 12, 31, 23, 59, 59, 999000), 1.0, {}), (T(2024, 1, 1), 2.0, {})])
    assert rollup.rollup(df, [unit]).count() == 2


def test_week_starts_monday_and_quarter_in_april(spark):
    df = readings_frame(spark, [(T(2026, 1, 4, 23), 1.0, {}), (T(2026, 5, 17), 2.0, {})])
    got = {r["batch"]: r["timestamp_rx"] for r in rollup.rollup(df, ["week"]).union(rollup.rollup(df, ["quarter"])).collect()
           if r["maximum_measure"] == 1.0 or r["batch"] == "quarter" and r["maximum_measure"] == 2.0}
    assert got["week"] == T(2025, 12, 29)
    assert got["quarter"] == T(2026, 4, 1)


def test_infinities_are_kept_and_cancel_to_nan(spark):
    df = readings_frame(spark, [(T(2023, 3, 1, 10), float("inf"), {}), (T(2023, 3, 1, 10), float("-inf"), {})])
    row = rollup.rollup(df, ["hour"]).first()
    assert row["maximum_measure"] == float("inf") and row["minimum_measure"] == float("-inf")
    assert row["mean_measure"] != row["mean_measure"]


def test_zoned_day_follows_local_midnight(spark):
    df = readings_frame(spark, [(T(2026, 1, 5, 22, 30), 1.0, {}), (T(2026, 1, 5, 23, 30), 2.0, {})])
    got = sorted(r["timestamp_rx"] for r in rollup.rollup(df, ["day"], zone="Europe/Berlin").collect())
    assert got == [T(2026, 1, 4, 23), T(2026, 1, 5, 23)]
    summer = readings_frame(spark, [(T(2025, 7, 1, 21, 59), 1.0, {})])
    assert rollup.rollup(summer, ["day"], zone="Europe/Berlin").first()["timestamp_rx"] == T(2025, 6, 30, 22)


def test_zoned_utc_equals_plain_day(spark, odd):
    readings = tables.readings(spark, odd)
    assert_same_rows(rows(rollup.rollup(readings, ["day"], zone="UTC")), rows(rollup.rollup(readings, ["day"])))


def test_unknown_or_repeated_unit_raises(spark):
    df = readings_frame(spark, [(T(2023, 3, 1), 1.0, {})])
    with pytest.raises(ValueError):
        rollup.rollup(df, ["fortnight"])
    with pytest.raises(ValueError):
        rollup.rollup(df, ["hour", "hour"])
    assert rollup.rollup(df, []).count() == 0


def test_multi_granularity_equals_union_of_single(spark, odd):
    readings = tables.readings(spark, odd)
    together = rows(rollup.rollup_all(readings))
    apart = [r for u in timefn.STANDARD_UNITS for r in rows(rollup.rollup(readings, [u]))]
    assert_same_rows(together, apart)


def test_laws_over_real_readings(spark, odd):
    rolled = rollup.rollup_all(tables.readings(spark, odd))
    finite = rolled.where(~F.isnan("mean_measure") & (F.abs("maximum_measure") < float("inf"))
                          & (F.abs("minimum_measure") < float("inf")))
    bad = finite.where((F.col("minimum_measure") - 0.0005 > F.col("mean_measure"))
                       | (F.col("mean_measure") > F.col("maximum_measure") + 0.0005))
    assert bad.count() == 0
    # A coarser granularity covers exactly the same readings: per device
    # and metadata, max and min agree between second and year.
    cols = ["device_name", "device_type", "description", "unit"]
    per = {u: multiset(rows(rolled.where(F.col("batch") == u).groupBy(*cols).agg(
        F.max("maximum_measure"), F.min("minimum_measure")))) for u in ("second", "year")}
    assert per["second"] == per["year"]


def test_result_does_not_depend_on_partitioning(spark, odd):
    readings = tables.readings(spark, odd)
    one = rows(rollup.rollup_all(readings.coalesce(1)))
    many = rows(rollup.rollup_all(readings.repartition(13)))
    assert_same_rows(one, many)


def test_stored_types(spark, odd):
    stored = rollup.rollup_all(tables.readings(spark, odd), stored=True)
    assert dict(stored.dtypes)["mean_measure"] == "float"
    assert dict(rollup.rollup_all(tables.readings(spark, odd)).dtypes)["mean_measure"] == "double"


def test_duplicate_key_audit_counts_versions(spark):
    r = (T(2023, 1, 1), "d", "t", "x", 1.0, 1.0, 1.0, "u", "hour")
    other = r[:7] + ("v",) + r[8:]
    df = spark.createDataFrame([r, r, r, other, r[:8] + ("day",)], schemas.ROLLUPS)
    assert rows(rollup.duplicate_keys(df)) == [(T(2023, 1, 1), "d", "hour", 4, 2)]


@pytest.mark.parametrize("units,zone", [
    (timefn.STANDARD_UNITS, None),
    (("week", "month", "quarter", "year"), None),
    (("minute", "hour", "day", "week"), "Europe/Berlin"),
    (("hour", "day", "month"), "Asia/Kolkata"),
])
def test_cascade_equals_fanout(spark, odd, units, zone):
    readings = tables.readings(spark, odd)
    fan = rows(rollup.rollup(readings, units, zone=zone))
    cascade = rows(rollup.rollup(readings, units, zone=zone, strategy="cascade"))
    assert_same_rows(cascade, fan)
    with pytest.raises(ValueError):
        rollup.rollup(readings, units, strategy="tree")
