-- Per device and UTC day of receive time: complete readings, how many lie outside the
-- device's configured range (hull of its catalog entries), and the lowest and highest of those.
WITH catalog AS (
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
), ranges AS (
  SELECT device_id, min(range_low) AS range_low, max(range_high) AS range_high
  FROM catalog WHERE range_low IS NOT NULL AND range_high IS NOT NULL GROUP BY device_id
), checked AS (
  SELECT date_trunc('day', timezone('UTC', r.timestamp_rx)) AS timestamp_rx, r.device_name, g.range_low, g.range_high,
         r.measure, r.measure < CAST(g.range_low AS FLOAT) OR r.measure > CAST(g.range_high AS FLOAT) AS outside
  FROM readings r JOIN ranges g ON r.device_name = g.device_id
  WHERE r.timestamp IS NOT NULL AND r.timestamp_rx IS NOT NULL AND r.topic IS NOT NULL
    AND r.device_name IS NOT NULL AND r.device_type IS NOT NULL AND r.description IS NOT NULL
    AND r.measure IS NOT NULL AND r.unit IS NOT NULL AND NOT isnan(r.measure)
)
SELECT timestamp_rx, device_name, range_low, range_high,
       count(*) AS readings,
       count(*) FILTER (WHERE outside) AS out_of_range,
       min(measure) FILTER (WHERE outside) AS lowest_measure,
       max(measure) FILTER (WHERE outside) AS highest_measure
FROM checked
GROUP BY timestamp_rx, device_name, range_low, range_high
HAVING count(*) FILTER (WHERE outside) > 0
