-- Files and bytes landed per UTC day and routed table.
WITH f AS (
  SELECT path, regexp_extract(path, '[^/]*$') AS file_name, modification_time, length FROM landed_files
), m AS (
  SELECT f.path, min(e.table_id) AS table_id
  FROM f JOIN entity_spec e
    ON NOT regexp_matches(e.file_pattern, '\[\[:[A-Za-z]+:\]\]')
   AND regexp_matches(f.file_name, e.file_pattern)
  GROUP BY f.path
)
SELECT CAST(f.modification_time AT TIME ZONE 'UTC' AS DATE) AS day,
  CASE WHEN m.table_id IS NULL THEN 'unrouted' ELSE e.table_nm END AS table_nm, count(*) AS files, sum(f.length) AS bytes
FROM f LEFT JOIN m USING (path) LEFT JOIN entity_spec e ON e.table_id = m.table_id
GROUP BY 1, 2
