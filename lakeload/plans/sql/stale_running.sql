-- Running rows untouched for over 24 hours before 2026-06-01 00:00 UTC.
SELECT id, key_path, last_updated,
  (epoch_us(TIMESTAMPTZ '2026-06-01 00:00:00+00') - epoch_us(last_updated)) / 3600000000.0 AS age_hours
FROM file_registry
WHERE state = 'Running'
  AND (last_updated IS NULL OR last_updated < TIMESTAMPTZ '2026-05-31 00:00:00+00')
