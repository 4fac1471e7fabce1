-- Readings whose text columns are null or at most 255 characters long.
SELECT timezone('UTC', timestamp) AS timestamp, timezone('UTC', timestamp_rx) AS timestamp_rx, topic, device_name, device_type, description, measure, unit
FROM readings
WHERE (topic IS NULL OR length(topic) <= 255)
  AND (device_name IS NULL OR length(device_name) <= 255)
  AND (device_type IS NULL OR length(device_type) <= 255)
  AND (description IS NULL OR length(description) <= 255)
  AND (unit IS NULL OR length(unit) <= 255)
