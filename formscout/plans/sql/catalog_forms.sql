-- Forms of the crawl and of the recovery, once per unit and content, with their coverage period.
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
), judged AS (
    SELECT DISTINCT r.url,
           coalesce(contains(r.headers['content-type'], 'application/pdf'), false)
           AND coalesce(len(list_filter(t.pages, lambda p: coalesce(contains(p, 'Summary of Benefits and Coverage (SBC)'), false))) > 0, false) AS is_hit
    FROM responses r LEFT JOIN texts t ON t.file_hash = md5(r.body)
    WHERE r.attempt = 2 AND r.status = 200
),
att AS (SELECT DISTINCT d.url, u.unit_id, d.domain FROM dom d JOIN unit_domains u ON lower(u.domain) = d.domain),
names AS (SELECT DISTINCT url, CASE WHEN contains(coalesce(headers['content-disposition'], ''), 'filename=')
          THEN regexp_extract(
                 CASE WHEN regexp_matches(substr(headers['content-disposition'], strpos(headers['content-disposition'], 'filename=') + 9), '^".*"$')
                      THEN substr(substr(headers['content-disposition'], strpos(headers['content-disposition'], 'filename=') + 9), 2,
                                  length(substr(headers['content-disposition'], strpos(headers['content-disposition'], 'filename=') + 9)) - 2)
                      ELSE substr(headers['content-disposition'], strpos(headers['content-disposition'], 'filename=') + 9) END,
                 '[^/]*$')
          ELSE regexp_extract(url, '[^/]*$') END AS filename FROM responses WHERE attempt = 2 AND status = 200),
hits AS (SELECT j.url, n.filename FROM judged j JOIN names n USING (url) WHERE j.is_hit),
found AS (SELECT DISTINCT a.unit_id, 'no page' AS page, a.url AS file_url, h.filename, a.domain
          FROM att a JOIN hits h USING (url)),
hit_domains AS (SELECT DISTINCT a.domain FROM att a JOIN hits h USING (url)),
missing AS (SELECT DISTINCT unit_id, 'no page' AS page, 'SBC not found via crawling' AS file_url,
                   'SBC not found via crawling' AS filename, domain
            FROM att WHERE domain NOT IN (SELECT domain FROM hit_domains)),
report AS (SELECT * FROM found UNION ALL SELECT * FROM missing),
uh AS (
    SELECT unit_id, coalesce(regexp_extract(start_url, '^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#]*)', 1), '') AS host
    FROM unit_state
),
sources AS (
    SELECT uh.unit_id, d.file_hash, d.url, true AS crawled
    FROM download_log d JOIN uh ON d.host = uh.host AND uh.host <> '' JOIN texts t USING (file_hash)
    WHERE contains(lower(array_to_string(t.pages[1:3], chr(12))), 'summary of benefits and coverage')
    UNION ALL
    SELECT f.unit_id, md5(r.body), r.url, false FROM found f JOIN responses r ON r.url = f.file_url AND r.attempt = 2
),
places AS (
    SELECT file_hash, list_filter(list_transform(pages[1:3], lambda p: regexp_extract(p, '(?i)coverage period[\t\n\v\f\r \x{85}\p{Z}]*:?[\t\n\v\f\r \x{85}\p{Z}]*([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})[\t\n\v\f\r \x{85}\p{Z}]*[-–][\t\n\v\f\r \x{85}\p{Z}]*([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})([^0-9]|$)', ['first', 'last', 'rest'])),
                                  lambda m: m.first <> '')[1] AS place
    FROM texts
),
days AS (
    SELECT file_hash, CAST(try_strptime(place.first, '%m/%d/%Y') AS DATE) AS first_day,
           CAST(try_strptime(place.last, '%m/%d/%Y') AS DATE) AS last_day
    FROM places
)
SELECT s.unit_id, s.file_hash, min(s.url) AS url, count(DISTINCT s.url) AS n_urls,
       bool_or(s.crawled) AS from_crawl, bool_or(NOT s.crawled) AS from_recovery,
       any_value(CASE WHEN d.last_day IS NOT NULL THEN d.first_day END) AS first_day,
       any_value(CASE WHEN d.first_day IS NOT NULL THEN d.last_day END) AS last_day
FROM sources s LEFT JOIN days d USING (file_hash)
GROUP BY s.unit_id, s.file_hash
