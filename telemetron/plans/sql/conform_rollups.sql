-- Six-granularity rollup in stored types, keeping rows whose text fits 255 characters.
WITH rolled AS (
WITH complete AS (
  SELECT * FROM readings
  WHERE timestamp IS NOT NULL AND timestamp_rx IS NOT NULL AND topic IS NOT NULL
    AND device_name IS NOT NULL AND device_type IS NOT NULL AND description IS NOT NULL
    AND measure IS NOT NULL AND unit IS NOT NULL AND NOT isnan(measure)
), units(batch) AS (
  VALUES ('second'), ('minute'), ('hour'), ('day'), ('month'), ('year')
)
SELECT date_trunc(units.batch, timezone('UTC', timestamp_rx)) AS timestamp_rx,
       device_name, device_type, description,
       max(measure) AS maximum_measure,
       CAST(round(avg(measure), 3) AS FLOAT) AS mean_measure,
       min(measure) AS minimum_measure,
       unit,
       units.batch AS batch
FROM complete, units
GROUP BY 1, device_name, device_type, description, unit, units.batch
)
SELECT * FROM rolled
WHERE length(device_name) <= 255 AND length(device_type) <= 255 AND length(description) <= 255
  AND length(unit) <= 255 AND length(batch) <= 255
