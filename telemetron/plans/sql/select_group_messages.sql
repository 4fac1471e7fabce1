-- Messages whose topic has 'freezer_hall_a' as its second '/'-separated part.
WITH env AS (
  SELECT msg_id, value,
         CASE WHEN json_valid(value) AND json_type(CAST(value AS JSON)) = 'OBJECT'
                   AND json_type(CAST(value AS JSON) -> 'data') = 'ARRAY'
              THEN CAST(value AS JSON) -> 'data' ->> 0 END AS topic
  FROM messages
)
SELECT msg_id, value FROM env WHERE string_split(topic, '/')[2] = 'freezer_hall_a'
