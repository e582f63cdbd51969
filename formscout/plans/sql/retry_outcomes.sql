-- Outcome of each retried URL.
WITH a1 AS (SELECT url, any_value(status) AS status FROM responses WHERE attempt = 1 GROUP BY url),
a2 AS (SELECT url, any_value(status) AS status, any_value(headers['content-type']) AS ct FROM responses WHERE attempt = 2 GROUP BY url)
SELECT a2.url, a1.status AS first_status, a2.status AS retry_status,
       CASE WHEN a2.status = 200 AND coalesce(contains(lower(a2.ct), 'pdf'), false) THEN 'document'
            WHEN a2.status = 200 THEN 'ok'
            WHEN a2.status = 404 THEN 'not_found'
            WHEN a2.status IS NULL THEN 'error'
            ELSE 'other' END AS outcome
FROM a2 LEFT JOIN a1 USING (url)
