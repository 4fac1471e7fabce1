"""Properties over generated readings: encoding inverts decoding, rollups ignore partitioning."""

from __future__ import annotations

import datetime as dt

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from helpers import assert_same_rows, rows
from telemetron import schemas
from telemetron.operators import decode, encode, rollup

EPOCH = dt.datetime(1970, 1, 1)

text = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=40)
millis = st.integers(min_value=-62135596800000, max_value=253402300799999)
finite32 = st.floats(width=32, allow_nan=False, allow_infinity=False)


def reading():
    return st.tuples(millis, millis, text, text, text, text, finite32, text)


def to_row(r):
    ts, rx, topic, name, dtype, desc, measure, unit = r
    return (EPOCH + dt.timedelta(milliseconds=ts), EPOCH + dt.timedelta(milliseconds=rx),
            topic, name, dtype, desc, float(np.float32(measure)), unit)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(reading(), min_size=1, max_size=60))
def test_decoding_inverts_encoding(spark, generated):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([to_row(r) for r in generated], schemas.READINGS)
    encoded = encode.encode_readings(df).withColumn("msg_id", F.monotonically_increasing_id())
    decoded = decode.decode_readings(encoded)
    got = decoded.select(F.unix_millis("timestamp"), F.unix_millis("timestamp_rx"), *schemas.READING_COLUMNS[2:])
    expected = df.select(F.unix_millis("timestamp"), F.unix_millis("timestamp_rx"), *schemas.READING_COLUMNS[2:])
    assert_same_rows(rows(got), rows(expected))


bucket_time = st.integers(min_value=1_700_000_000_000, max_value=1_700_000_000_000 + 400 * 86_400_000)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(bucket_time, st.sampled_from(["a", "b", "c"]), st.sampled_from(["V", "kV"]),
                          st.floats(min_value=-1e4, max_value=1e4, width=32)), min_size=1, max_size=80),
       st.integers(min_value=1, max_value=9))
def test_rollup_ignores_partitioning_and_matches_union(spark, generated, parts):
    data = [(EPOCH, EPOCH + dt.timedelta(milliseconds=t), "s/g/DDATA/e/" + d, d, "x", "y", float(np.float32(m)), u)
            for t, d, u, m in generated]
    df = spark.createDataFrame(data, schemas.READINGS)
    together = rows(rollup.rollup_all(df.repartition(parts)))
    apart = rollup.stack(*[rollup.rollup(df.coalesce(1), [u]) for u in ("second", "minute", "hour", "day", "month", "year")])
    assert_same_rows(together, rows(apart))


epoch_text = st.one_of(
    st.integers(min_value=-10**20, max_value=10**20).map(str),
    st.integers(min_value=-10**15, max_value=10**15).map(lambda n: f"+{n}" if n >= 0 else str(n)),
    st.text(alphabet="0123456789+-.eE abc", max_size=16),
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(epoch_text, min_size=1, max_size=200))
def test_epoch_guard_follows_the_integer_rule(spark, texts):
    import re

    from pyspark.sql import functions as F

    from telemetron.functions import timefn

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(F.unix_millis(timefn.epoch_ms_to_timestamp(F.col("t")))).collect()]

    def rule(t):
        if not re.fullmatch(r"[+-]?[0-9]+", t):
            return None
        n = int(t)
        return n if timefn.MIN_EPOCH_MS <= n <= timefn.MAX_EPOCH_MS else None

    assert got == [rule(t) for t in texts]


def python_bucket(ms: int, unit: str, zone: str | None) -> int:
    from zoneinfo import ZoneInfo

    tz = ZoneInfo(zone) if zone else dt.timezone.utc
    t = (dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(milliseconds=ms)).astimezone(tz)
    if unit == "second":
        b = t.replace(microsecond=0)
    elif unit == "minute":
        b = t.replace(second=0, microsecond=0)
    elif unit == "hour":
        b = t.replace(minute=0, second=0, microsecond=0)
    else:
        d = t.date()
        if unit == "week":
            d = d - dt.timedelta(days=d.weekday())
        elif unit == "month":
            d = d.replace(day=1)
        elif unit == "quarter":
            d = d.replace(month=(d.month - 1) // 3 * 3 + 1, day=1)
        elif unit == "year":
            d = d.replace(month=1, day=1)
        b = dt.datetime(d.year, d.month, d.day, tzinfo=tz)
    return int((b - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(milliseconds=1))


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(min_value=-2_208_988_800_000, max_value=4_102_444_800_000), min_size=1, max_size=100))
def test_buckets_follow_the_calendar(spark, stamps):
    from pyspark.sql import functions as F

    from telemetron.functions import timefn

    df = spark.createDataFrame([(m,) for m in stamps], "ms long").select(F.timestamp_millis("ms").alias("ts"))
    cases = [(u, None) for u in timefn.UNITS] + [("day", "Europe/Berlin"), ("hour", "Asia/Kolkata")]
    got = df.select(*[F.unix_millis(timefn.bucket_start(F.col("ts"), u, z)) for u, z in cases]).collect()
    for m, row in zip(stamps, got):
        assert list(row) == [python_bucket(m, u, z) for u, z in cases]
