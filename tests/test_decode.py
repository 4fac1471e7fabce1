"""Decoding relay messages: literal wire cases, edge cases, and a brute-force check."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

import brute_force_decoder
from helpers import assert_same_rows, rows
from telemetron import schemas
from telemetron.operators import decode

# The messages below are made up for the tests, in the relay's wire format.
VALUE_9 = ("{'device_type': 'temperature_transmitter', 'description': 'Brine temperature', "
           "'measure': -4.512, 'unit': '%s'}")


def payload(metrics: str, rx: str = "1677664800125") -> str:
    return "{'timestamp': '1677664800120', 'metrics': %s, 'seq': '7', 'timestamp_rx': %s}" % (metrics, rx)


def metric(name: str = "device_9", value: str | None = None, ts: str = "'1677664800100'") -> str:
    value = value if value is not None else '"%s"' % (VALUE_9 % "°C")
    return "{'name': '%s', 'timestamp': %s, 'datatype': 12, 'value': %s}" % (name, ts, value)


def envelope(topic: str, body: str) -> str:
    import json

    return json.dumps({"data": [topic, body]}, ensure_ascii=False)


TOPIC = "spBv1.0/ice_plant/DDATA/sensors/device_9"


def frame(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "msg_id long, value string")


def ms(n):
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=n)


def test_full_message_decodes_to_one_reading(spark):
    raw = envelope(TOPIC, payload("[%s]" % metric()))
    escaped = raw.replace("°", "\\u00b0")
    assert "\\u00b0" in escaped
    got = rows(decode.decode_readings(frame(spark, [raw, escaped])))
    expected = (ms(1677664800100), ms(1677664800125), TOPIC, "device_9",
                "temperature_transmitter", "Brine temperature", pytest.approx(-4.512, abs=1e-6), "°C")
    assert len(got) == 2
    for row in got:
        assert row[1] == 0
        assert row[2:] == expected


EDGE_CASES = [
    ("{oops", [()]),
    ('{"data":["t"]}', [("topic",)]),
    ('{"data": null}', [()]),
    ("", [()]),
    ("null", [()]),
    (envelope(TOPIC, "{'timestamp': '1', 'seq': '2', 'timestamp_rx': 1677664800125}"), [("timestamp_rx", "topic")]),
    (envelope(TOPIC, payload("[]")), [("timestamp_rx", "topic")]),
    (envelope(TOPIC, payload("[%s]" % metric(value="21.5"))), [("timestamp", "timestamp_rx", "topic", "device_name")]),
    (envelope(TOPIC, payload("[%s]" % metric(value="True"))), [("topic",)]),
    (envelope(TOPIC, payload("[%s, %s]" % (metric("a"), metric("b")))), [schemas.READING_COLUMNS] * 2),
]


@pytest.mark.parametrize("value,non_null", EDGE_CASES)
def test_edge_cases_never_fail(spark, value, non_null):
    out = decode.decode_readings(frame(spark, [value])).select(*schemas.READING_COLUMNS).collect()
    assert len(out) == len(non_null)
    for row, cols in zip(out, non_null):
        assert {c for c in schemas.READING_COLUMNS if row[c] is not None} == set(cols)


def test_nan_and_inf_in_value_null_the_value_fields(spark):
    for word in ("nan", "inf", "None", "True"):
        value = '"%s"' % (VALUE_9 % "°C").replace("-4.512", word)
        out = decode.decode_readings(frame(spark, [envelope(TOPIC, payload("[%s]" % metric(value=value)))])).first()
        assert out["device_name"] == "device_9"
        assert (out["device_type"], out["description"], out["measure"], out["unit"]) == (None,) * 4


def test_single_quote_inside_double_quoted_description(spark):
    value = "'{\\'device_type\\': \\'tt\\', \\'description\\': \"Operator\\'s room\", \\'measure\\': 1.5, \\'unit\\': \\'C\\'}'"
    out = decode.decode_readings(frame(spark, [envelope(TOPIC, payload("[%s]" % metric(value=value)))])).first()
    assert (out["device_type"], out["description"], out["measure"], out["unit"]) == ("tt", "Operator's room", 1.5, "C")


@pytest.mark.parametrize(
    "text,expected",
    [
        ("'0'", 0),
        ("'-1'", -1),
        ("'+7'", 7),
        ("'abc'", None),
        ("''", None),
        ("'1.7e12'", None),
        ("1.7e12", None),
        ("'99999999999999999999'", None),
        ("'253402300800000'", None),
        ("'253402300799999'", 253402300799999),
        ("'-62135596800000'", -62135596800000),
        ("'-62135596800001'", None),
        ("1677664800100", 1677664800100),
    ],
)
def test_device_time_guard(spark, text, expected):
    from pyspark.sql import functions as F

    msg = envelope(TOPIC, payload("[%s]" % metric(ts=text)))
    out = decode.epoch_to_timestamp(frame(spark, [msg])).select(
        "device_time_text", F.unix_millis("timestamp").alias("ms")).first()
    assert out["ms"] == expected


def test_receive_time_as_text_or_missing(spark):
    quoted = envelope(TOPIC, payload("[%s]" % metric(), rx="'1677664800125'"))
    missing = envelope(TOPIC, "{'metrics': [%s]}" % metric())
    got = [r["timestamp_rx"] for r in decode.decode_payload(frame(spark, [quoted, missing])).orderBy("msg_id").collect()]
    assert got == [ms(1677664800125), None]


def test_payload_fields_and_metric_count(spark):
    msgs = [
        envelope(TOPIC, payload("[%s, %s]" % (metric("a"), metric("b")))),
        envelope(TOPIC, payload("[]")),
        envelope(TOPIC, "{'timestamp': '5', 'seq': '9'}"),
        envelope(TOPIC, "{'timestamp': '5', 'seq': True}"),
        "{oops",
    ]
    got = [tuple(r) for r in decode.decode_payload(frame(spark, msgs)).orderBy("msg_id").collect()]
    assert got == [
        (0, "1677664800120", "7", ms(1677664800125), 2),
        (1, "1677664800120", "7", ms(1677664800125), 0),
        (2, "5", "9", None, None),
        (3, None, None, None, None),
        (4, None, None, None, None),
    ]


def test_metric_raw_fields(spark):
    msgs = [envelope(TOPIC, payload("[%s, %s]" % (metric("a", value="21.5"), metric("b"))))]
    got = rows(decode.decode_metrics(frame(spark, msgs)).orderBy("metric_index"))
    assert got[0] == (0, 0, "a", "1677664800100", 12, None, "21.5")
    assert got[1][:6] == (0, 1, "b", "1677664800100", 12, None)
    assert got[1][6] == VALUE_9 % "°C"


def test_metric_list_with_a_non_object_element(spark):
    msgs = [envelope(TOPIC, payload("['oops', %s]" % metric("b"))),
            envelope(TOPIC, payload("'not a list'"))]
    got = rows(decode.decode_readings(frame(spark, msgs)).select("msg_id", "metric_index", "device_name", "timestamp_rx"))
    assert sorted(got, key=str) == sorted([(0, 0, None, ms(1677664800125)), (0, 1, "b", ms(1677664800125)),
                                           (1, None, None, ms(1677664800125))], key=str)


def test_malformed_lists_only_undecodable_messages(spark):
    msgs = {
        0: "{oops",
        1: '{"data":["t"]}',
        2: "",
        3: "null",
        4: envelope(TOPIC, payload("[%s]" % metric(value="inf"))),
        5: envelope(TOPIC, "{'timestamp': None}"),
        6: envelope(TOPIC, payload("[]")),
        7: envelope(TOPIC, "{'timestamp': '1'}"),
        8: envelope(TOPIC, payload("[%s]" % metric(value='"{\'measure\': nan}"'))),
        9: envelope(TOPIC, payload("[%s]" % metric(ts="'abc'"))),
        10: '{"data": ["t", null]}',
    }
    df = spark.createDataFrame(sorted(msgs.items()), "msg_id long, value string")
    got = {r["msg_id"]: r["value"] for r in decode.decode_malformed(df).collect()}
    assert set(got) == {0, 1, 2, 3, 4, 5, 10}
    assert got[4] == msgs[4]


def test_topic_parts_and_group_filter(spark):
    msgs = [
        envelope("spBv1.0/brine_loop_b/NDATA/gw000-009", payload("[]")),
        envelope("a/b/c/d/e/f", payload("[]")),
        envelope("spBv1.0/Brine_loop_b/DDATA/gw/dev", payload("[]")),
        "{oops",
    ]
    got = rows(decode.topic_parts(frame(spark, msgs)).orderBy("msg_id"))
    assert got[0][2:] == ("spBv1.0", "brine_loop_b", "NDATA", "gw000-009", None)
    assert got[1][2:] == ("a", "b", "c", "d", "e")
    assert got[3][1:] == (None,) * 6
    kept = [r["msg_id"] for r in decode.select_group_messages(frame(spark, msgs), "brine_loop_b").collect()]
    assert kept == [0]


def test_matches_brute_force_decoder_on_odd_messages(spark, odd):
    messages = duckdb.sql(f"SELECT msg_id, value FROM '{odd}/messages.parquet'").fetchall()
    expected = [r for mid, v in messages for r in brute_force_decoder.decode_readings(mid, v)]
    df = spark.createDataFrame(messages, "msg_id long, value string")
    assert_same_rows(rows(decode.decode_readings(df)), expected)


def test_every_layer_view_agrees_with_readings(spark, odd):
    from telemetron.sources import tables

    messages = tables.messages(spark, odd)
    readings = decode.decode_readings(messages).where("metric_index IS NOT NULL")
    values = decode.decode_metric_value(messages)
    times = decode.epoch_to_timestamp(messages)
    assert_same_rows(rows(values), rows(readings.select("msg_id", "metric_index", "device_type", "description",
                                                        "measure", "unit")))
    assert_same_rows(rows(times.drop("device_time_text")),
                     rows(readings.select("msg_id", "metric_index", "timestamp", "timestamp_rx")))
    metrics = decode.decode_metrics(messages)
    assert_same_rows(rows(times.select("msg_id", "metric_index", "device_time_text")),
                     rows(metrics.select("msg_id", "metric_index", "timestamp")))


def test_trailing_text_and_single_quoted_envelope_are_undecodable(spark):
    good = envelope(TOPIC, payload("[%s]" % metric()))
    msgs = [
        good + " junk",
        good.replace('"', "'", 1).replace('"', "'", 1).replace('"', "'", 1).replace('"', "'", 1),
        envelope(TOPIC, payload("[%s]" % metric()) + " junk"),
        good + "\n",
    ]
    got = {r["msg_id"]: r for r in decode.decode_readings(frame(spark, msgs)).collect()}
    assert got[0]["topic"] is None
    assert got[1]["topic"] is None
    assert got[2]["topic"] == TOPIC and got[2]["timestamp_rx"] is None
    assert got[3]["device_name"] == "device_9"
    malformed = {r["msg_id"] for r in decode.decode_malformed(frame(spark, msgs)).collect()}
    assert malformed == {0, 1, 2}


@pytest.mark.parametrize("view", ["payload", "metrics", "malformed"])
def test_views_match_brute_force_decoder_on_odd_messages(spark, odd, view):
    messages = duckdb.sql(f"SELECT msg_id, value FROM '{odd}/messages.parquet'").fetchall()
    df = spark.createDataFrame(messages, "msg_id long, value string")
    if view == "payload":
        expected = [brute_force_decoder.decode_payload(m, v) for m, v in messages]
        got = rows(decode.decode_payload(df))
    elif view == "metrics":
        expected = [r for m, v in messages for r in brute_force_decoder.decode_metrics(m, v)]
        got = rows(decode.decode_metrics(df))
    else:
        expected = [(m, v) for m, v in messages if brute_force_decoder.is_malformed(v)]
        got = rows(decode.decode_malformed(df))
    assert_same_rows(got, expected)


def test_nested_bare_word_nulls_every_payload_field(spark):
    msg = envelope(TOPIC, payload("[%s]" % metric(value="nan")))
    assert rows(decode.decode_payload(frame(spark, [msg]))) == [(0, None, None, None, None)]


def test_value_field_of_another_type_keeps_the_other_fields(spark):
    value = '"%s"' % (VALUE_9 % "°C").replace("-4.512", "'-4.512'")
    out = decode.decode_readings(frame(spark, [envelope(TOPIC, payload("[%s]" % metric(value=value)))])).first()
    assert (out["device_type"], out["description"], out["measure"], out["unit"]) == (
        "temperature_transmitter", "Brine temperature", None, "°C")
