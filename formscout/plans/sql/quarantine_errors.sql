-- Stored files that cannot be read, with their error.
WITH f AS (SELECT DISTINCT relative_path AS path, file_hash FROM download_log),
e AS (
    SELECT f.path,
           CASE WHEN t.file_hash IS NULL THEN 'missing' ELSE coalesce(t.error, 'unknown') END AS error
    FROM f LEFT JOIN texts t USING (file_hash)
    WHERE t.file_hash IS NULL OR t.pages IS NULL
)
SELECT path, min(error) AS error FROM e GROUP BY path
