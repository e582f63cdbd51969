-- Failed URLs given to units registered on their domain.
WITH furls AS (
    SELECT url, run_id FROM (SELECT regexp_replace(line, '^[\t\n\v\f\r \x{85}\p{Z}]+|[\t\n\v\f\r \x{85}\p{Z}]+$', '', 'g') AS url, run_id FROM failure_log)
    WHERE regexp_matches(url, '^[hH][tT][tT][pP][sS]?://[^/?#\s]')
),
fu AS (SELECT DISTINCT url FROM furls),
fh AS (
    SELECT url, lower(regexp_replace(regexp_replace(coalesce(regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#]*)', 1), ''), '^.*@', ''), ':[0-9]*$', '')) AS host
    FROM fu
),
best AS (
    SELECT fh.url, fh.host, max(length(s.suffix)) AS slen
    FROM fh JOIN suffixes s ON ends_with(fh.host, '.' || lower(s.suffix))
    GROUP BY fh.url, fh.host
),
dom AS (
    SELECT fh.url, fh.host,
           CASE WHEN b.slen IS NULL THEN fh.host
                ELSE regexp_extract(left(fh.host, length(fh.host) - b.slen - 1), '[^.]*$') || '.' || right(fh.host, CAST(b.slen AS BIGINT)) END AS domain,
           CASE WHEN b.slen IS NULL THEN ''
                ELSE coalesce(regexp_extract(left(fh.host, length(fh.host) - b.slen - 1), '^(.*)\.[^.]*$', 1), '') END AS subdomain
    FROM fh LEFT JOIN best b USING (url)
)
SELECT DISTINCT d.url, u.unit_id, d.domain
FROM dom d JOIN unit_domains u ON lower(u.domain) = d.domain
