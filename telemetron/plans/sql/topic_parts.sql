-- The five '/'-separated parts of each message's Sparkplug topic; missing parts are null.
WITH env AS (
  SELECT msg_id,
         CASE WHEN json_valid(value) AND json_type(CAST(value AS JSON)) = 'OBJECT'
                   AND json_type(CAST(value AS JSON) -> 'data') = 'ARRAY'
              THEN CAST(value AS JSON) -> 'data' ->> 0 END AS topic
  FROM messages
), parts AS (
  SELECT msg_id, topic, string_split(topic, '/') AS p FROM env
)
SELECT msg_id, topic,
       p[1] AS namespace, p[2] AS group_name, p[3] AS message_type,
       CASE WHEN len(p) >= 4 THEN p[4] END AS edge_node,
       CASE WHEN len(p) >= 5 THEN p[5] END AS device
FROM parts
