-- One row per device entry of each edge-node configuration file, with the sorted range.
WITH docs AS (
  SELECT config_id, CAST(doc AS JSON) AS j
  FROM edge_configs
  WHERE json_valid(doc) AND json_type(CAST(doc AS JSON)) = 'OBJECT'
), entries AS (
  SELECT config_id,
         j -> '$.mqtt_spb_entity_devices' AS e,
         unnest(map_entries(CAST(j -> '$.mqtt_spb_entity_devices.devices' AS MAP(VARCHAR, JSON)))) AS kv
  FROM docs
), devices AS (
  SELECT config_id, kv.key AS device_key,
         e -> 'configuration' ->> 'spb_group_name' AS group_name,
         e -> 'configuration' ->> 'spb_eon_name' AS edge_node,
         kv.value AS d
  FROM entries
), ranged AS (
  SELECT *,
         d -> 'range' AS r,
         json_type(d -> 'range') = 'ARRAY' AND json_array_length(d -> 'range') = 2
           AND json_type(d -> 'range' -> 0) IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
           AND json_type(d -> 'range' -> 1) IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') AS two_numbers
  FROM devices
)
SELECT config_id, device_key,
       d -> 'attributes' ->> 'device_id' AS device_id,
       d -> 'attributes' ->> 'device_type' AS device_type,
       d -> 'attributes' ->> 'unit' AS unit,
       d -> 'attributes' ->> 'description' AS description,
       group_name, edge_node,
       CASE WHEN two_numbers THEN least(CAST(r ->> 0 AS DOUBLE), CAST(r ->> 1 AS DOUBLE)) END AS range_low,
       CASE WHEN two_numbers THEN greatest(CAST(r ->> 0 AS DOUBLE), CAST(r ->> 1 AS DOUBLE)) END AS range_high
FROM ranged
