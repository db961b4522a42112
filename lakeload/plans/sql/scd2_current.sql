-- Rows of the film history flagged current.
SELECT film_id, title, release_date, runtime_min, original_language, budget, status, updated_at
FROM film_history
WHERE is_current
