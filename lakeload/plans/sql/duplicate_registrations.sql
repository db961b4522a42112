-- File events registered more than once, with their ids in order.
SELECT bucket, key_path, created, count(*) AS n, list_sort(list(id)) AS ids
FROM file_registry
WHERE bucket IS NOT NULL AND key_path IS NOT NULL AND created IS NOT NULL
GROUP BY bucket, key_path, created
HAVING count(*) > 1
