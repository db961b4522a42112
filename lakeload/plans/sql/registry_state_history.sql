SELECT
  l.registry_id,
  last(l.key_path ORDER BY l.changed_at, l.change_id) AS key_path,
  list(l.state ORDER BY l.changed_at, l.change_id) AS states,
  list(l.job_id ORDER BY l.changed_at, l.change_id) AS job_ids,
  count(*) FILTER (l.state = 'Running') AS claims,
  max(l.changed_at) AS last_changed,
  l.registry_id NOT IN (SELECT id FROM file_registry) AS purged,
  l.registry_id IN (SELECT id FROM file_registry)
    AND last(l.state ORDER BY l.changed_at, l.change_id) IN ('Running', 'Ready')
    AND max(l.changed_at) < TIMESTAMPTZ '2026-05-31 00:00:00+00' AS stuck
FROM registry_log l
GROUP BY l.registry_id
