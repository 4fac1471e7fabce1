"""Device catalog read from edge-node configuration files.

Each file is a JSON object whose ``mqtt_spb_entity_devices.devices`` map
holds one entry per device, with its attributes and a two-number value
range.  The catalog grows with the device count, so it is kept as a
DataFrame; joins decide on broadcasting from its measured size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemetron import schemas
from telemetron.functions import wire

_RANGE = T.ArrayType(T.DoubleType())


def _last_of_each_key(entries: Column) -> Column:
    """Key and value of a parsed JSON object; of a repeated key the last value, as JSON readers do."""
    from_end = F.reverse(F.map_keys(entries))
    return F.filter(F.map_entries(entries),
                    lambda entry, i: F.array_position(from_end, entry["key"]) + i == F.size(from_end))


def device_catalog(configs: DataFrame) -> DataFrame:
    """One row per configured device, keyed by (config_id, device_key).

    ``range_low`` / ``range_high`` are the smaller and larger of the two
    range numbers whatever their written order; both are null unless the
    range holds exactly two numbers.  Files that are not readable JSON
    objects give no rows, even when part of them parsed before an error.
    """
    read = configs.select(
        "config_id",
        "doc",
        F.from_json(
            wire.object_text(F.col("doc")),
            schemas.EDGE_CONFIG_DOC,
            {**wire.PARSE_JSON, "columnNameOfCorruptRecord": schemas.CORRUPT},
        ).alias("_read"),
    )
    parsed = read.select(
        "config_id", F.when(wire.readable(F.col("doc"), F.col("_read")), F.col("_read")).alias("_doc")
    )
    entity = F.col("_doc")["mqtt_spb_entity_devices"]
    devices = parsed.select(
        "config_id",
        entity["configuration"]["spb_group_name"].alias("group_name"),
        entity["configuration"]["spb_eon_name"].alias("edge_node"),
        F.inline(_last_of_each_key(entity["devices"])).alias("device_key", "_dev"),
    )
    dev = F.col("_dev")
    attrs = dev["attributes"]
    ranged = devices.select(
        "config_id",
        "device_key",
        attrs["device_id"].alias("device_id"),
        attrs["device_type"].alias("device_type"),
        attrs["unit"].alias("unit"),
        attrs["description"].alias("description"),
        "group_name",
        "edge_node",
        F.from_json(dev["range"], _RANGE, wire.PARSE_JSON).alias("_range"),
    )
    r = F.col("_range")
    two_numbers = (F.size(r) == 2) & F.get(r, 0).isNotNull() & F.get(r, 1).isNotNull()
    return ranged.select(
        "config_id",
        "device_key",
        "device_id",
        "device_type",
        "unit",
        "description",
        "group_name",
        "edge_node",
        F.when(two_numbers, F.least(F.get(r, 0), F.get(r, 1))).alias("range_low"),
        F.when(two_numbers, F.greatest(F.get(r, 0), F.get(r, 1))).alias("range_high"),
    )
