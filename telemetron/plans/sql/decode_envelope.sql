-- Topic (element 0) and payload text (element 1) of each message's JSON data array.
WITH env AS (
  SELECT msg_id,
         CASE WHEN json_valid(value) AND json_type(CAST(value AS JSON)) = 'OBJECT'
                   AND json_type(CAST(value AS JSON) -> 'data') = 'ARRAY'
              THEN CAST(value AS JSON) -> 'data' END AS data
  FROM messages
)
SELECT msg_id, data ->> 0 AS topic, data ->> 1 AS payload FROM env
