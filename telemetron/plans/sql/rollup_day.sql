-- Per-device max, mean (3 places) and min of measure per day of receive time (UTC),
-- over readings with no null column and a measure that is not NaN.
SELECT date_trunc('day', timezone('UTC', timestamp_rx)) AS timestamp_rx,
       device_name, device_type, description,
       max(measure) AS maximum_measure,
       round(avg(measure), 3) AS mean_measure,
       min(measure) AS minimum_measure,
       unit,
       'day' AS batch
FROM readings
WHERE timestamp IS NOT NULL AND timestamp_rx IS NOT NULL AND topic IS NOT NULL
  AND device_name IS NOT NULL AND device_type IS NOT NULL AND description IS NOT NULL
  AND measure IS NOT NULL AND unit IS NOT NULL AND NOT isnan(measure)
GROUP BY 1, device_name, device_type, description, unit
