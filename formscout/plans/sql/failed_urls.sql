-- First-attempt URLs whose response cannot be processed.
WITH first AS (
    SELECT url, any_value(status) AS status, any_value(headers['content-type']) AS ct,
           any_value(headers['location']) AS loc, any_value(error_class) AS error_class
    FROM responses WHERE attempt = 1 GROUP BY url
)
SELECT url, status, error_class FROM first
WHERE status IS NULL OR status < 200 OR status > 399 OR (status = 200 AND ct IS NULL)
