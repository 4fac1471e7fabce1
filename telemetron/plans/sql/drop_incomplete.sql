-- Readings with no null column and a measure that is not NaN.
SELECT timezone('UTC', timestamp) AS timestamp, timezone('UTC', timestamp_rx) AS timestamp_rx, topic, device_name, device_type, description, measure, unit
FROM readings
WHERE timestamp IS NOT NULL AND timestamp_rx IS NOT NULL AND topic IS NOT NULL
  AND device_name IS NOT NULL AND device_type IS NOT NULL AND description IS NOT NULL
  AND measure IS NOT NULL AND unit IS NOT NULL AND NOT isnan(measure)
