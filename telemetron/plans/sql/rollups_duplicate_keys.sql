-- Stored rollup keys held by two or more rows, with the number of distinct rows among them.
WITH distinct_rows AS (
  SELECT timestamp_rx, device_name, device_type, description, maximum_measure, mean_measure,
         minimum_measure, unit, batch, count(*) AS n
  FROM rollups
  GROUP BY ALL
)
SELECT timezone('UTC', timestamp_rx) AS timestamp_rx, device_name, batch, sum(n) AS rows, count(*) AS versions
FROM distinct_rows
GROUP BY timestamp_rx, device_name, batch
HAVING sum(n) > 1
