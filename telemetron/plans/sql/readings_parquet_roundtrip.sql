-- The readings table, unchanged.
SELECT timezone('UTC', timestamp) AS timestamp, timezone('UTC', timestamp_rx) AS timestamp_rx, topic, device_name, device_type, description, measure, unit
FROM readings
