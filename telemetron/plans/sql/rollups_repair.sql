WITH versions AS (SELECT DISTINCT * FROM rollups)
SELECT * FROM versions
QUALIFY count(*) OVER (PARTITION BY timestamp_rx, device_name, batch) = 1
