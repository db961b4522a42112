-- Film rows valid at 2025-06-01 00:00 UTC.
SELECT film_id, title, release_date, runtime_min, original_language, budget, status, updated_at
FROM film_history
WHERE effective_date <= TIMESTAMPTZ '2025-06-01 00:00:00+00'
  AND (end_date IS NULL OR end_date > TIMESTAMPTZ '2025-06-01 00:00:00+00')
