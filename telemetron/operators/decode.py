"""Decode relay messages into envelopes, payloads, metrics and readings.

Every operator here is a narrow transform (no shuffle) over a DataFrame with
``msg_id`` and ``value``; it works the same on a batch table and on a
stream.  Each text layer is parsed once per row: the parsed struct is kept
as a column and its fields are read in a later projection, so Catalyst
never copies a ``from_json`` into several expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetron import schemas
from telemetron.functions import timefn, topic as topicfn, wire

def _parse_once(parsed: Column, name: str) -> Column:
    """Emit a parsed struct through a one-element generator.

    A filter on the parsed fields cannot be pushed below a generator, so
    Catalyst cannot copy the ``from_json`` into the filter and parse the
    same text twice.
    """
    return F.inline(F.array(F.struct(parsed.alias(name))))


def envelopes(messages: DataFrame, *keep: str) -> DataFrame:
    """msg_id, topic and payload text of every message (plus ``keep`` columns).

    Element 0 of the envelope's data array is the topic, element 1 the
    payload; later elements are ignored and missing ones are null.  A text
    that is not a JSON object with a data array gives both null.  The
    private ``_data`` column keeps the array for checks on its length.
    """
    parsed = messages.select("msg_id", *keep, _parse_once(wire.envelope_data(F.col("value")), "_data"))
    return parsed.select(
        "msg_id",
        *keep,
        wire.envelope_topic(F.col("_data")).alias("topic"),
        wire.envelope_payload(F.col("_data")).alias("payload"),
        "_data",
    )


def decode_envelope(messages: DataFrame) -> DataFrame:
    """msg_id, topic, payload: the envelope split, text exactly as decoded."""
    return envelopes(messages).select("msg_id", "topic", "payload")


def payloads(enveloped: DataFrame, *keep: str) -> DataFrame:
    """Add the parsed payload: ``_ok`` (readable object), ``_p`` and ``_metrics``."""
    parsed = enveloped.select("msg_id", *keep, "topic", "payload", "_data",
                              _parse_once(wire.parse_payload(F.col("payload")), "_p"))
    payload, p = F.col("payload"), F.col("_p")
    ok = wire.payload_is_object(payload, p)
    return parsed.select(
        "msg_id",
        *keep,
        "topic",
        "payload",
        "_data",
        F.when(ok, p).alias("_p"),
        ok.alias("_ok"),
        wire.payload_metrics(payload, p).alias("_metrics"),
    )


def decode_payload(messages: DataFrame) -> DataFrame:
    """Publish time, sequence number, receive time and metric count per message.

    An unreadable payload gives nulls; ``metrics`` is null when the list is
    absent and 0 when it is empty.
    """
    decoded = payloads(envelopes(messages))
    p, metrics = F.col("_p"), F.col("_metrics")
    return decoded.select(
        "msg_id",
        p["timestamp"].alias("publish_time"),
        p["seq"].alias("seq"),
        timefn.epoch_ms_to_timestamp(p["timestamp_rx"]).alias("timestamp_rx"),
        F.when(metrics.isNotNull(), F.size(metrics)).alias("metrics"),
    )


def _metric_rows(messages: DataFrame, outer: bool, *keep: str) -> DataFrame:
    """One row per metric (or, with ``outer``, one row for a message without any)."""
    decoded = payloads(envelopes(messages, *keep), *keep)
    explode = F.posexplode_outer if outer else F.posexplode
    return decoded.select("msg_id", *keep, "topic", "_p", explode("_metrics").alias("metric_index", "_m"))


def decode_metrics(messages: DataFrame) -> DataFrame:
    """The raw fields of every metric of every readable payload."""
    m = F.col("_m")
    return _metric_rows(messages, outer=False).select(
        "msg_id",
        "metric_index",
        m["name"].alias("name"),
        m["timestamp"].alias("timestamp"),
        m["datatype"].try_cast("int").alias("datatype"),
        m["stringValue"].alias("string_value"),
        m["value"].alias("value"),
    )


def _with_value(rows: DataFrame, *keep: str) -> DataFrame:
    """Add ``_v``, the parsed metric value, null unless the value text is a readable object."""
    parsed = rows.select(*keep, F.col("_m")["value"].alias("_value"),
                         _parse_once(wire.parse_metric_value(F.col("_m")["value"]), "_v_read"))
    v = F.col("_v_read")
    return parsed.select(*keep, F.when(wire.readable(F.col("_value"), v), v).alias("_v"))


def decode_metric_value(messages: DataFrame) -> DataFrame:
    """Device type, description, measure and unit packed in each metric value."""
    rows = _with_value(_metric_rows(messages, outer=False), "msg_id", "metric_index")
    v = F.col("_v")
    return rows.select(
        "msg_id",
        "metric_index",
        v["device_type"].alias("device_type"),
        v["description"].alias("description"),
        v["measure"].alias("measure"),
        v["unit"].alias("unit"),
    )


def epoch_to_timestamp(messages: DataFrame) -> DataFrame:
    """Device time text and both times as timestamps, per metric."""
    m, p = F.col("_m"), F.col("_p")
    return _metric_rows(messages, outer=False).select(
        "msg_id",
        "metric_index",
        m["timestamp"].alias("device_time_text"),
        timefn.epoch_ms_to_timestamp(m["timestamp"]).alias("timestamp"),
        timefn.epoch_ms_to_timestamp(p["timestamp_rx"]).alias("timestamp_rx"),
    )


def decode_readings(messages: DataFrame, *keep: str) -> DataFrame:
    """Flat readings, one per metric, keeping every message.

    A message without metrics, with an empty list or with an unreadable
    payload gives one row (``metric_index`` null) with what it has; an
    unreadable message gives one all-null row.  Nothing is filtered or
    de-duplicated, so the same function serves batch replay and streams.
    """
    rows = _with_value(_metric_rows(messages, True, *keep), "msg_id", *keep, "metric_index", "topic", "_p", "_m")
    m, p, v = F.col("_m"), F.col("_p"), F.col("_v")
    return rows.select(
        "msg_id",
        *keep,
        "metric_index",
        timefn.epoch_ms_to_timestamp(m["timestamp"]).alias("timestamp"),
        timefn.epoch_ms_to_timestamp(p["timestamp_rx"]).alias("timestamp_rx"),
        "topic",
        m["name"].alias("device_name"),
        v["device_type"].alias("device_type"),
        v["description"].alias("description"),
        v["measure"].alias("measure"),
        v["unit"].alias("unit"),
    )


def device_births(messages: DataFrame) -> DataFrame:
    """What each device announced about itself, and when: one row per birth message of a device.

    An attribute is the value of the metric with its name, of several the
    last; it is null if the message has none.  Births without a receive time
    are left out.
    """
    device, metrics = topicfn.topic_part(F.col("topic"), 4), F.col("_metrics")
    decoded = payloads(envelopes(messages).where(topicfn.topic_part(F.col("topic"), 2) == "DBIRTH"))

    def announced(name: str) -> Column:
        return F.get(F.reverse(F.filter(metrics, lambda m: m["name"] == name)), 0)["value"].alias(name)

    return decoded.select("msg_id", device.alias("device_name"), timefn.epoch_ms_to_timestamp(F.col("_p")["timestamp_rx"]).alias(
        "announced_at"), *map(announced, ("device_type", "description", "unit"))).where(
            "device_name is not null and announced_at is not null")


def readings_from_messages(messages: DataFrame) -> DataFrame:
    """The eight reading columns decoded from messages, as ingest stores them.

    Only ``value`` is needed; ``msg_id`` may be absent, as in a stream of plain text.
    """
    if "msg_id" not in messages.columns:
        messages = messages.withColumn("msg_id", F.lit(None).cast("long"))
    return decode_readings(messages).select(*schemas.READING_COLUMNS)


def decode_malformed(messages: DataFrame) -> DataFrame:
    """Messages that cannot be decoded at all, with their text unchanged.

    That is: no JSON object with a data array of at least two elements, or
    a payload that is not a readable object.  Missing or empty metric lists,
    unreadable metric values and bad times do not count.
    """
    decoded = payloads(envelopes(messages, "value"), "value")
    data = F.col("_data")
    bad = data.isNull() | (F.size(data) < 2) | ~F.col("_ok")
    return decoded.where(bad).select("msg_id", "value")


def topic_parts(messages: DataFrame) -> DataFrame:
    """Namespace, group, message type, edge node and device of each topic."""
    topic = F.col("topic")
    return envelopes(messages).select("msg_id", "topic", *topicfn.topic_parts(topic))


def in_group(topic: Column, group: str) -> Column:
    """True when the topic's group part equals ``group`` exactly."""
    return F.coalesce(topicfn.group_of(topic) == F.lit(group), F.lit(False))


def select_group_messages(messages: DataFrame, group: str) -> DataFrame:
    """Messages of one Sparkplug group, value unchanged, redeliveries kept."""
    return envelopes(messages, "value").where(in_group(F.col("topic"), group)).select("msg_id", "value")
