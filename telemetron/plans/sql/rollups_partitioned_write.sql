-- Stored rollup rows of granularity 'minute'.
SELECT timezone('UTC', timestamp_rx) AS timestamp_rx, device_name, device_type, description, maximum_measure, mean_measure, minimum_measure, unit, batch
FROM rollups WHERE batch = 'minute'
