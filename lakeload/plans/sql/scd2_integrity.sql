-- Per film: distinct versions, stored repeats, current rows, intersecting
-- pairs of non-empty validity intervals, and gaps between neighbours in
-- effective_date order.  Films with one current row and nothing else wrong
-- are left out.
WITH d AS (
  SELECT DISTINCT * FROM film_history WHERE film_id IS NOT NULL
), n AS (
  SELECT *, row_number() OVER () AS rid,
    coalesce(end_date, TIMESTAMPTZ '9999-12-31 00:00:00+00') AS e
  FROM d
), stored AS (
  SELECT film_id, count(*) AS stored FROM film_history WHERE film_id IS NOT NULL GROUP BY film_id
), base AS (
  SELECT film_id, count(*) AS versions, count(*) FILTER (WHERE is_current) AS current_rows FROM d GROUP BY film_id
), ov AS (
  SELECT a.film_id, count(*) AS overlaps
  FROM n a JOIN n b
    ON a.film_id = b.film_id AND a.rid < b.rid
   AND a.effective_date < a.e AND b.effective_date < b.e
   AND a.effective_date < b.e AND b.effective_date < a.e
  GROUP BY a.film_id
), g AS (
  SELECT film_id, count(*) FILTER (WHERE prev_end < effective_date) AS gaps
  FROM (
    SELECT film_id, effective_date,
      lag(end_date) OVER (PARTITION BY film_id ORDER BY effective_date, end_date NULLS LAST) AS prev_end
    FROM d
  ) GROUP BY film_id
)
SELECT base.film_id, base.versions, stored.stored - base.versions AS repeats, base.current_rows,
  coalesce(ov.overlaps, 0) AS overlaps, coalesce(g.gaps, 0) AS gaps
FROM base JOIN stored USING (film_id) LEFT JOIN ov USING (film_id) LEFT JOIN g USING (film_id)
WHERE base.current_rows <> 1 OR stored.stored - base.versions > 0 OR coalesce(ov.overlaps, 0) > 0 OR coalesce(g.gaps, 0) > 0
