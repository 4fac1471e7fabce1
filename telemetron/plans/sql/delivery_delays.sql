WITH delays AS (
  SELECT date_trunc('day', timestamp_rx) AS day,
         string_split(topic, '/')[2] AS group_name,
         string_split(topic, '/')[4] AS edge_node,
         epoch_ms(timestamp_rx) - epoch_ms("timestamp") AS delay
  FROM readings
  WHERE len(string_split(topic, '/')) >= 4 AND "timestamp" IS NOT NULL AND timestamp_rx IS NOT NULL
)
SELECT day, group_name, edge_node, count(*) AS readings,
       quantile_disc(delay, 0.5) AS median_ms, quantile_disc(delay, 0.95) AS p95_ms, max(delay) AS max_ms
FROM delays
GROUP BY ALL
