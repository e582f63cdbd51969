-- First-attempt 404s per host.
WITH first AS (
    SELECT url, any_value(status) AS status, any_value(headers['content-type']) AS ct,
           any_value(headers['location']) AS loc, any_value(error_class) AS error_class
    FROM responses WHERE attempt = 1 GROUP BY url
),
nf AS (SELECT coalesce(regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#]*)', 1), '') AS host, url FROM first WHERE status = 404)
SELECT host, count(*) AS n_not_found, array_to_string(list_sort(list(DISTINCT url)), ', ') AS urls
FROM nf GROUP BY host
