-- Each landed file routed to the lowest matching table; patterns with a
-- POSIX bracket class match nothing.
WITH f AS (
  SELECT path, regexp_extract(path, '[^/]*$') AS file_name FROM landed_files
), m AS (
  SELECT f.path, e.table_id
  FROM f JOIN entity_spec e
    ON NOT regexp_matches(e.file_pattern, '\[\[:[A-Za-z]+:\]\]')
   AND regexp_matches(f.file_name, e.file_pattern)
), best AS (
  SELECT path, min(table_id) AS table_id, count(*) AS n FROM m GROUP BY path
)
SELECT f.path, f.file_name, b.table_id, e.table_nm, e.preproc, CAST(coalesce(b.n, 0) AS INTEGER) AS n_matches
FROM f LEFT JOIN best b USING (path) LEFT JOIN entity_spec e ON e.table_id = b.table_id
