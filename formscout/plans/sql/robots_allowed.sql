-- First-attempt URLs that the robots rules allow.
WITH u AS (
    SELECT DISTINCT url,
           lower(regexp_replace(regexp_replace(coalesce(regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#]*)', 1), ''), '^.*@', ''), ':[0-9]*$', '')) AS host,
           regexp_replace(regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//[^/?#]*([^#]*)', 1), '^([^/]|$)', '/\1') AS pq
    FROM responses WHERE attempt = 1
), m AS (
    SELECT u.url, r.allow, length(r.path_prefix) AS n
    FROM u JOIN rules r ON lower(r.host) = u.host AND starts_with(u.pq, r.path_prefix)
), best AS (
    SELECT url, allow FROM (
        SELECT *, row_number() OVER (PARTITION BY url ORDER BY n DESC, allow DESC) AS rn FROM m)
    WHERE rn = 1
)
SELECT u.url FROM u LEFT JOIN best b USING (url) WHERE coalesce(b.allow, true)
