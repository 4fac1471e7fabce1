"""Encode readings back into relay text, and re-wrap relay envelopes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetron.functions import wire
from telemetron.operators.clean import is_complete


def encode_readings(readings: DataFrame) -> DataFrame:
    """One strict-JSON relay message per complete reading with a finite measure.

    Decoding the output yields exactly the input readings: the metric is
    named after the device, its timestamp and the payload's ``timestamp_rx``
    are epoch milliseconds, and the measure is written as the shortest
    decimal that reads back as the same 32-bit float.
    """
    measure = F.col("measure")
    finite = is_complete() & (F.abs(measure) != F.lit(float("inf")))
    value = wire.encode_metric_value(F.col("device_type"), F.col("description"), measure, F.col("unit"))
    payload = wire.encode_payload(F.col("device_name"), F.col("timestamp"), F.col("timestamp_rx"), value)
    return readings.where(finite).select(wire.encode_envelope(F.col("topic"), payload).alias("value"))


def wrap_envelopes(enveloped: DataFrame) -> DataFrame:
    """Strict JSON envelope for every message with a topic and a payload.

    The payload text is carried as it is; only the outer layer is written.
    """
    topic, payload = F.col("topic"), F.col("payload")
    return enveloped.where(topic.isNotNull() & payload.isNotNull()).select(
        "msg_id", wire.encode_envelope(topic, payload).alias("value")
    )
