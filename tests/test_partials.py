"""Partial rollups and the tables that hold them."""

import datetime as dt
import math
import random
import struct
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from helpers import rows
from telemetron import schemas
from telemetron.operators import partials, rollup
from telemetron.plans import partial_store

NOON = dt.datetime(2026, 1, 5, 12)


def reading(measure, device="d", at=NOON):
    return at, at, "t", device, "type", "text", measure, "C"


def float32(x):
    return struct.unpack("f", struct.pack("f", x))[0]


def rounded(values):
    """Exact mean, half away from zero to 3 places."""
    mean = sum(map(Fraction, values)) / len(values)
    return (-1 if mean < 0 else 1) * (math.floor(abs(mean) * 1000 + Fraction(1, 2)) / 1000)


def test_means_are_exact_at_every_magnitude(spark):
    random.seed(5)
    groups = {f"wide{i}": [float32(random.choice([-1, 1]) * random.uniform(1, 2) * 2.0 ** random.randint(-149, 126)) for _ in range(9)]
              for i in range(60)}
    groups |= {f"power{e}": [2.0**e, -(2.0**e), 0.0, 21.0625, float32(0.1)] for e in range(-149, 128, 3)}
    groups |= {"cancel": [3e38, 1.5, -3e38], "tie": [0.0005, 0.0], "half": [0.0625, 0.0], "negative": [-0.0625, 0.0], "zero": [0.0, -0.0]}
    groups = {d: [float32(x) for x in xs] for d, xs in groups.items()}
    data = [reading(x, d) for d, xs in groups.items() for x in xs]
    random.shuffle(data)
    found = partials.rollups_of(partials.partial_rollups(spark.createDataFrame(data, schemas.READINGS), ["day"])).collect()
    assert {r.device_name: (r.readings, r.mean_measure + 0.0) for r in found} == {
        d: (len(xs), rounded(xs) + 0.0) for d, xs in groups.items()}


def test_one_partial_serves_all_units(spark):
    data = [reading(float(i), at=NOON + dt.timedelta(days=i)) for i in range(40)]
    found = partials.partial_rollups(spark.createDataFrame(data, schemas.READINGS))
    assert found.count() == 40
    counts = {r.batch: r["count"] for r in partials.rollups_of(found).groupBy("batch").count().collect()}
    assert counts == {"second": 40, "minute": 40, "hour": 40, "day": 40, "week": 6, "month": 2, "quarter": 1, "year": 1}


def test_infinities(spark):
    data = [reading(x, d) for d, xs in {"up": [math.inf, 1.0], "down": [-math.inf], "both": [math.inf, -math.inf, 2.0]}.items() for x in xs]
    found = partials.rollups_of(partials.partial_rollups(spark.createDataFrame(data, schemas.READINGS), ["day"])).collect()
    means = {r.device_name: r.mean_measure for r in found}
    assert means["up"] == math.inf and means["down"] == -math.inf and math.isnan(means["both"])


@pytest.fixture(scope="module")
def deliveries(spark, odd):
    given = spark.read.parquet(f"{odd}/readings.parquet")
    return given, [given.where(F.pmod(F.xxhash64(*given.columns), F.lit(5)) == i) for i in range(5)]
