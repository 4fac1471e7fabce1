-- Daily mean per device and unit, each value weighted by how long it held, at most 24 hours.
WITH moments AS (
  SELECT device_name, unit, timestamp_rx AS t, CAST(max(measure) AS DOUBLE) AS measure
  FROM readings
  WHERE device_name IS NOT NULL AND unit IS NOT NULL AND timestamp_rx IS NOT NULL AND isfinite(measure)
  GROUP BY ALL
), followed AS (
  SELECT *, lead(t) OVER (PARTITION BY device_name, unit ORDER BY t) AS following FROM moments
), spans AS (
  SELECT *, least(following, t + INTERVAL 24 HOUR) AS until FROM followed WHERE following IS NOT NULL
), days AS (
  SELECT *, unnest(generate_series(date_trunc('day', t), until, INTERVAL 1 DAY)) AS day FROM spans
), parts AS (
  SELECT day, device_name, unit, measure,
         epoch_us(least(until, day + INTERVAL 1 DAY)) - epoch_us(greatest(t, day)) AS held
  FROM days
)
SELECT day, device_name, unit, sum(held) / 1e6 AS covered_seconds, sum(measure * held) / sum(held) AS mean_measure
FROM parts
WHERE held > 0
GROUP BY day, device_name, unit
