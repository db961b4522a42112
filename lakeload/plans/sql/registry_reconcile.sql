-- Landed keys never registered, and registered file keys with nothing landed.
WITH l AS (
  SELECT DISTINCT substr(path, 12) AS key FROM landed_files WHERE starts_with(path, 'file:/lake/')
), r AS (
  SELECT key_path AS key, count(*) AS rows FROM file_registry GROUP BY key_path
)
SELECT coalesce(l.key, r.key) AS key,
  CASE WHEN r.key IS NULL THEN 'unregistered' ELSE 'missing' END AS status,
  coalesce(r.rows, 0) AS rows
FROM l FULL JOIN r ON l.key = r.key
WHERE (l.key IS NOT NULL AND r.key IS NULL) OR (l.key IS NULL AND NOT ends_with(r.key, '/'))
