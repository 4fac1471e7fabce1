"""A brute-force, Spark-free decoder of relay messages, used only by tests.

It reads each layer with Python's own parsers (``json`` for the envelope,
``ast`` for the dict-literal layers) and follows the documented rules:
a layer is readable when it is an object made of strings, numbers, lists
and objects only; bare words (True, None, nan, inf, ...) make it unreadable.
"""

from __future__ import annotations

import ast
import datetime as dt
import json
import re

import numpy as np

MIN_MS = -62135596800000
MAX_MS = 253402300799999
EPOCH = dt.datetime(1970, 1, 1)


def _literal(node):
    if isinstance(node, ast.Dict):
        out = {}
        for k, v in zip(node.keys, node.values):
            if not (isinstance(k, ast.Constant) and isinstance(k.value, str)):
                raise ValueError("key")
            out[k.value] = _literal(v)
        return out
    if isinstance(node, ast.List):
        return [_literal(e) for e in node.elts]
    if isinstance(node, ast.Constant) and type(node.value) in (str, int, float):
        return node.value
    if isinstance(node, ast.UnaryOp) and isinstance(node.op, (ast.USub, ast.UAdd)):
        inner = _literal(node.operand)
        if type(inner) in (int, float):
            return -inner if isinstance(node.op, ast.USub) else inner
    raise ValueError("not a plain literal")


def parse_object(text):
    """The object in ``text`` (JSON or Python dict literal), or None."""
    if text is None:
        return None
    try:
        value = _literal(ast.parse(text.strip(), mode="eval").body)
    except (SyntaxError, ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def as_text(value):
    if value is None:
        return None
    if isinstance(value, str):
        return value
    if isinstance(value, (int, float)):
        return repr(value) if isinstance(value, float) else str(value)
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def epoch_ms(value):
    text = as_text(value)
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    ms = int(text)
    if not MIN_MS <= ms <= MAX_MS:
        return None
    return EPOCH + dt.timedelta(milliseconds=ms)


def envelope(value):
    try:
        env = json.loads(value)
    except (ValueError, TypeError):
        return None
    if not isinstance(env, dict) or not isinstance(env.get("data"), list):
        return None
    return env["data"]


def decode_readings(msg_id, value):
    """Rows (msg_id, metric_index, timestamp, timestamp_rx, topic, device_name,
    device_type, description, measure, unit) of one message."""
    data = envelope(value)
    topic = data[0] if data and len(data) > 0 else None
    payload_text = data[1] if data and len(data) > 1 else None
    payload = parse_object(payload_text)
    if payload is None:
        return [(msg_id, None, None, None, topic, None, None, None, None, None)]
    rx = epoch_ms(payload.get("timestamp_rx"))
    metrics = payload.get("metrics")
    if not isinstance(metrics, list) or not metrics:
        return [(msg_id, None, None, rx, topic, None, None, None, None, None)]
    rows = []
    for i, metric in enumerate(metrics):
        metric = metric if isinstance(metric, dict) else {}
        packed = parse_object(as_text(metric.get("value"))) or {}
        measure = packed.get("measure")
        measure = float(np.float32(measure)) if type(measure) in (int, float) else None
        rows.append(
            (
                msg_id,
                i,
                epoch_ms(metric.get("timestamp")),
                rx,
                topic,
                as_text(metric.get("name")),
                as_text(packed.get("device_type")),
                as_text(packed.get("description")),
                measure,
                as_text(packed.get("unit")),
            )
        )
    return rows


def decode_payload(msg_id, value):
    """(msg_id, publish_time, seq, timestamp_rx, metrics) of one message."""
    data = envelope(value)
    payload = parse_object(data[1] if data and len(data) > 1 else None)
    if payload is None:
        return (msg_id, None, None, None, None)
    metrics = payload.get("metrics")
    return (
        msg_id,
        as_text(payload.get("timestamp")),
        as_text(payload.get("seq")),
        epoch_ms(payload.get("timestamp_rx")),
        len(metrics) if isinstance(metrics, list) else None,
    )


def decode_metrics(msg_id, value):
    """(msg_id, metric_index, name, timestamp, datatype, string_value, value) rows."""
    data = envelope(value)
    payload = parse_object(data[1] if data and len(data) > 1 else None)
    metrics = payload.get("metrics") if payload else None
    if not isinstance(metrics, list):
        return []
    out = []
    for i, metric in enumerate(metrics):
        metric = metric if isinstance(metric, dict) else {}
        code = metric.get("datatype")
        code = int(code) if type(code) is int or (isinstance(code, str) and re.fullmatch(r"[+-]?[0-9]+", code)) else None
        out.append((msg_id, i, as_text(metric.get("name")), as_text(metric.get("timestamp")), code,
                    as_text(metric.get("stringValue")), as_text(metric.get("value"))))
    return out


def is_malformed(value):
    data = envelope(value)
    return data is None or len(data) < 2 or parse_object(data[1]) is None
