-- Deliveries whose body is not a JSON object, or has neither envelope.
WITH m AS (
  SELECT message_id, received_at,
    CASE WHEN json_valid(body) AND CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT' THEN body END AS j
  FROM file_messages
)
SELECT message_id, received_at, CASE WHEN j IS NULL THEN 'not_json' ELSE 'unknown_shape' END AS reason
FROM m
WHERE j IS NULL
   OR (coalesce(json_type(j, '$.Records'), 'NULL') <> 'ARRAY' AND coalesce(json_type(j, '$.detail'), 'NULL') <> 'OBJECT')
