-- First-delivery events per UTC day: count, over an hour late, largest lag.
WITH m AS (
  SELECT message_id, received_at, receive_count,
    CASE WHEN json_valid(body) AND CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT' THEN body END AS body
  FROM file_messages
), recs AS (
  SELECT message_id, received_at, receive_count, unnest(json_extract(body, '$.Records[*]')) AS r
  FROM m WHERE json_type(body, '$.Records') = 'ARRAY'
), events AS (
  SELECT message_id, received_at, receive_count,
    json_extract_string(r, '$.s3.bucket.name') AS bucket,
    json_extract_string(r, '$.s3.object.key') AS object_key,
    CAST(json_extract(r, '$.s3.object.size') AS BIGINT) AS size,
    json_extract_string(r, '$.userIdentity.principalId') AS principal,
    json_extract_string(r, '$.awsRegion') AS region,
    date_trunc('millisecond', try_cast(json_extract_string(r, '$.eventTime') AS TIMESTAMPTZ)) AS event_time
  FROM recs
  UNION ALL
  SELECT message_id, received_at, receive_count,
    json_extract_string(body, '$.detail.bucket.name'),
    json_extract_string(body, '$.detail.object.key'),
    CAST(json_extract(body, '$.detail.object.size') AS BIGINT),
    json_extract_string(body, '$.detail.requester'),
    json_extract_string(body, '$.region'),
    date_trunc('millisecond', try_cast(json_extract_string(body, '$.time') AS TIMESTAMPTZ))
  FROM m
  WHERE body IS NOT NULL AND coalesce(json_type(body, '$.Records'), 'NULL') = 'NULL' AND json_type(body, '$.detail') = 'OBJECT'
)
SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS events,
  count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(event_time) > 3600000000) AS late,
  max(epoch_us(received_at) - epoch_us(event_time)) / 1000000.0 AS max_lag_seconds
FROM events WHERE receive_count = 1 AND event_time IS NOT NULL
GROUP BY 1
