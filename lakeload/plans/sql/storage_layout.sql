-- Archive name, date subfolder and 14-digit time of each registry row.
SELECT id,
  strftime(created AT TIME ZONE 'UTC', '%Y%m%d%H%M%S') AS time,
  coalesce(nullif(lower(regexp_extract(file, '^([A-Za-z]*)', 1)), ''), 'dates') AS name,
  strftime(created AT TIME ZONE 'UTC', '%Y/%m/%d') AS subfolder
FROM file_registry
