-- Per routing rule: landed files matched, files routed to it, files lost to
-- a lower table_id.  POSIX-class patterns match nothing.
WITH f AS (
  SELECT path, regexp_extract(path, '[^/]*$') AS file_name FROM landed_files
), m AS (
  SELECT f.path, e.table_id
  FROM f JOIN entity_spec e
    ON NOT regexp_matches(e.file_pattern, '\[\[:[A-Za-z]+:\]\]')
   AND regexp_matches(f.file_name, e.file_pattern)
), w AS (
  SELECT path, min(table_id) AS winner FROM m GROUP BY path
), c AS (
  SELECT m.table_id, count(*) AS matched, count(*) FILTER (WHERE m.table_id = w.winner) AS routed
  FROM m JOIN w USING (path) GROUP BY m.table_id
)
SELECT e.table_id, e.table_nm, coalesce(c.matched, 0) AS matched, coalesce(c.routed, 0) AS routed,
  coalesce(c.matched, 0) - coalesce(c.routed, 0) AS shadowed
FROM entity_spec e LEFT JOIN c ON c.table_id = e.table_id
