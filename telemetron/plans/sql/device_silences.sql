WITH times AS (
  SELECT DISTINCT device_name, timestamp_rx FROM readings
  WHERE device_name IS NOT NULL AND timestamp_rx IS NOT NULL
), steps AS (
  SELECT device_name, timestamp_rx AS silent_from,
         lead(timestamp_rx) OVER (PARTITION BY device_name ORDER BY timestamp_rx) AS silent_until,
         (SELECT max(timestamp_rx) FROM times) AS data_end
  FROM times
)
SELECT device_name, silent_from, silent_until,
       (epoch_us(coalesce(silent_until, data_end)) - epoch_us(silent_from)) // 1000000 AS silent_seconds
FROM steps
WHERE epoch_us(coalesce(silent_until, data_end)) - epoch_us(silent_from) > 86400000000
