-- Rows per registry state, and whether a run is due.
SELECT
  count(*) FILTER (WHERE state = 'Registered') AS registered,
  count(*) FILTER (WHERE state = 'Running') AS running,
  count(*) FILTER (WHERE state = 'Ready') AS ready,
  count(*) FILTER (WHERE state = 'Failed') AS failed,
  count(*) FILTER (WHERE state = 'Discarded') AS discarded,
  (count(*) FILTER (WHERE state = 'Registered') > 0 AND count(*) FILTER (WHERE state = 'Running') = 0) AS work_due
FROM file_registry
