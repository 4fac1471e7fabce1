"""Relay wire format: decode and encode its four nested text layers.

A relay message is the JSON envelope ``{"data": [TOPIC, PAYLOAD]}``.  PAYLOAD
is a Python dict literal (single quotes allowed) with ``timestamp``,
``metrics``, ``seq`` and ``timestamp_rx``; every metric carries a ``value``
that is itself the text of a dict literal with ``device_type``,
``description``, ``measure`` and ``unit``.

Spark's JSON reader accepts single-quoted names and strings, so each layer
is one ``from_json`` in the JVM.  A layer holding a bare word such as
``True``, ``None``, ``nan`` or ``inf`` is a syntax error and decodes to
nulls; it never fails the query.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemetron import schemas

# Without the last option the reader takes bare NaN and Infinity as numbers.
_PARSE = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "false"}
PARSE_JSON = {**_PARSE, "allowSingleQuotes": "false"}
_PARSE_PAYLOAD = {**_PARSE, "columnNameOfCorruptRecord": schemas.CORRUPT}
_ANY_OBJECT = T.MapType(T.StringType(), T.StringType())
_TEXT_LIST = T.ArrayType(T.StringType())


def object_text(text: Column) -> Column:
    """The text when it ends where its first value ends, otherwise null.

    The JSON reader stops after the first complete value, so it would accept
    an object followed by other text.  Here the text is followed by a mark,
    both as elements of one array: only if nothing else stands between them is
    the mark the second element.  The mark is a hash of the text, which the
    text can't hold itself.
    """
    mark = F.xxhash64(text).cast("string")
    whole = F.get_json_object(F.concat(F.lit("["), text, F.lit(","), mark, F.lit("]")), "$[1]") == mark
    return F.when((text.endswith("}") | text.rlike(r"\}\s*$")) & whole, text)


def envelope_data(value: Column) -> Column:
    """The envelope's ``data`` array; null unless the text is one object whose ``data`` is an array of strings.

    The envelope is strict JSON, so single quotes are not accepted here.  A
    second object with a mark follows the text, as in ``object_text``, and is
    read with it in a single parse.
    """
    mark = F.xxhash64(value)
    text = F.concat(F.lit("["), value, F.lit(',{"data":['), mark.cast("string"), F.lit("]}]"))
    read = F.from_json(text, T.ArrayType(schemas.ENVELOPE), PARSE_JSON)
    whole = F.filter(F.array(read), lambda objects: (F.size(objects) == 2) & (
        F.try_variant_get(F.get(F.get(objects, 1)["data"], 0), "$", "long") == mark))
    data = F.filter(F.transform(whole, lambda objects: F.get(objects, 0)["data"]), lambda items: F.forall(
        items, lambda item: F.schema_of_variant(item) == "STRING"))
    return F.get(F.transform(data, lambda items: F.transform(
        items, lambda item: F.try_variant_get(item, "$", "string"))), 0)


def envelope_topic(data: Column) -> Column:
    """Element 0 of the envelope's data array: the Sparkplug topic."""
    return F.get(data, 0)


def envelope_payload(data: Column) -> Column:
    """Element 1 of the envelope's data array: the payload text."""
    return F.get(data, 1)


def parse_payload(payload: Column) -> Column:
    """Payload text to its struct, in a single parse.

    The struct's ``_corrupt`` field holds the text when the parse failed
    anywhere.  With every leaf read as text that only happens for a syntax
    error, a text that is not an object, or a ``metrics`` entry that is not
    a list of objects (see ``payload_is_object`` and ``payload_metrics``).
    """
    return F.from_json(object_text(payload), schemas.PAYLOAD, _PARSE_PAYLOAD)


def readable(text: Column, parsed: Column) -> Column:
    """True when ``text`` is a readable object, judged from its parse.

    A parse with no corrupt-record mark read the whole object.  A marked
    parse is either unreadable (a syntax error, a bare word such as
    ``True`` or ``nan``, not an object) or an object with a field of
    another type than declared; a second, generic parse that runs only for
    marked rows tells the two apart.
    """
    return (
        F.when(parsed.isNull(), F.lit(False))
        .when(parsed[schemas.CORRUPT].isNull(), F.lit(True))
        .otherwise(F.from_json(object_text(text), _ANY_OBJECT, _PARSE).isNotNull())
    )


def payload_is_object(payload: Column, parsed: Column) -> Column:
    """True when the payload text is a readable object."""
    return readable(payload, parsed)


def payload_metrics(payload: Column, parsed: Column) -> Column:
    """The payload's metric list as structs, one per element.

    Normally this is the list read by ``parse_payload``.  When that parse
    was partial, the list is read again element by element, so a list with
    a non-object element still yields one (null-filled) metric per element,
    and a ``metrics`` entry that is not a list yields none.
    """
    fallback = F.transform(
        F.from_json(F.from_json(payload, _ANY_OBJECT, _PARSE)["metrics"], _TEXT_LIST, _PARSE),
        lambda text: F.from_json(object_text(text), schemas.METRIC, _PARSE),
    )
    return F.when(parsed[schemas.CORRUPT].isNull(), parsed["metrics"]).otherwise(fallback)


def parse_metric_value(value: Column) -> Column:
    """A metric's packed value text to device_type, description, measure, unit.

    Keep the result only where ``readable(value, parsed)`` holds.
    """
    return F.from_json(object_text(value), schemas.METRIC_VALUE, _PARSE_PAYLOAD)


# -- encoding ----------------------------------------------------------------

# Sparkplug datatype code of a string metric.
STRING_DATATYPE = 12


def encode_metric_value(device_type: Column, description: Column, measure: Column, unit: Column) -> Column:
    """Strict JSON text of a metric value; inverse of ``parse_metric_value``."""
    return F.to_json(
        F.struct(
            device_type.alias("device_type"),
            description.alias("description"),
            measure.alias("measure"),
            unit.alias("unit"),
        )
    )


def encode_payload(device_name: Column, device_time: Column, receive_time: Column, value_text: Column) -> Column:
    """Strict JSON payload text holding one metric, times as epoch ms."""
    metric = F.struct(
        device_name.alias("name"),
        F.unix_millis(device_time).cast("string").alias("timestamp"),
        F.lit(STRING_DATATYPE).alias("datatype"),
        value_text.alias("value"),
    )
    return F.to_json(
        F.struct(
            F.unix_millis(receive_time).cast("string").alias("timestamp"),
            F.array(metric).alias("metrics"),
            F.unix_millis(receive_time).alias("timestamp_rx"),
        )
    )


def encode_envelope(topic: Column, payload: Column) -> Column:
    """Strict JSON envelope ``{"data": [topic, payload]}``."""
    return F.to_json(F.struct(F.array(topic, payload).alias("data")))
