"""Declared schemas: storage tables and the layers of the relay wire format.

Each schema is declared once here and used by readers, decoders and writers.
"""

from __future__ import annotations

from pyspark.sql import types as T

# -- stored tables ---------------------------------------------------------

READING_COLUMNS = (
    "timestamp",
    "timestamp_rx",
    "topic",
    "device_name",
    "device_type",
    "description",
    "measure",
    "unit",
)

READINGS = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestamp_rx", T.TimestampType()),
        T.StructField("topic", T.StringType()),
        T.StructField("device_name", T.StringType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("measure", T.FloatType()),
        T.StructField("unit", T.StringType()),
    ]
)

ROLLUP_COLUMNS = (
    "timestamp_rx",
    "device_name",
    "device_type",
    "description",
    "maximum_measure",
    "mean_measure",
    "minimum_measure",
    "unit",
    "batch",
)

# Rollups as stored: the mean is narrowed to FLOAT after rounding.
ROLLUPS = T.StructType(
    [
        T.StructField("timestamp_rx", T.TimestampType()),
        T.StructField("device_name", T.StringType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("maximum_measure", T.FloatType()),
        T.StructField("mean_measure", T.FloatType()),
        T.StructField("minimum_measure", T.FloatType()),
        T.StructField("unit", T.StringType()),
        T.StructField("batch", T.StringType()),
    ]
)

MESSAGES = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("relay_topic", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

EDGE_CONFIGS = T.StructType(
    [
        T.StructField("config_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("doc", T.StringType()),
    ]
)

FETCH_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("batch", T.StringType()),
    ]
)

TABLES = {
    "readings": READINGS,
    "rollups": ROLLUPS,
    "messages": MESSAGES,
    "edge_configs": EDGE_CONFIGS,
    "fetch_requests": FETCH_REQUESTS,
}

# -- wire format -----------------------------------------------------------
#
# Leaves are read as text (the measure excepted): Spark's JSON reader turns
# a number or nested object found where text is declared into its JSON
# text, and a text field never fails to convert.  A syntax error nested
# inside a field still leaves the fields read before it filled in, so each
# parsed layer is kept only when its text is a readable object (see
# ``functions.wire.readable``).

CORRUPT = "_corrupt"

ENVELOPE = T.StructType([T.StructField("data", T.ArrayType(T.VariantType()))])

METRIC = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("datatype", T.StringType()),
        T.StructField("stringValue", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

PAYLOAD = T.StructType(
    [
        T.StructField("timestamp", T.StringType()),
        T.StructField("metrics", T.ArrayType(METRIC)),
        T.StructField("seq", T.StringType()),
        T.StructField("timestamp_rx", T.StringType()),
        T.StructField(CORRUPT, T.StringType()),
    ]
)

METRIC_VALUE = T.StructType(
    [
        T.StructField("device_type", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("measure", T.FloatType()),
        T.StructField("unit", T.StringType()),
        T.StructField(CORRUPT, T.StringType()),
    ]
)

# -- edge-node configuration files ----------------------------------------

EDGE_CONFIG_DOC = T.StructType(
    [
        T.StructField(
            "mqtt_spb_entity_devices",
            T.StructType(
                [
                    T.StructField(
                        "configuration",
                        T.StructType(
                            [
                                T.StructField("spb_group_name", T.StringType()),
                                T.StructField("spb_eon_name", T.StringType()),
                            ]
                        ),
                    ),
                    T.StructField(
                        "devices",
                        T.MapType(
                            T.StringType(),
                            T.StructType(
                                [
                                    T.StructField(
                                        "attributes",
                                        T.StructType(
                                            [
                                                T.StructField("device_id", T.StringType()),
                                                T.StructField("device_type", T.StringType()),
                                                T.StructField("unit", T.StringType()),
                                                T.StructField("description", T.StringType()),
                                            ]
                                        ),
                                    ),
                                    # Kept as JSON text so that a malformed range
                                    # cannot void its whole file.
                                    T.StructField("range", T.StringType()),
                                ]
                            ),
                        ),
                    ),
                ]
            ),
        ),
        T.StructField(CORRUPT, T.StringType()),
    ]
)
