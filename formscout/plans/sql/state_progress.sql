-- Pipeline progress per state, from the unit status lines.
WITH uh AS (
    SELECT unit_id, start_url, coalesce(regexp_extract(start_url, '^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#]*)', 1), '') AS host
    FROM unit_state
),
pages AS (SELECT uh.unit_id, count(c.url) AS n_pages FROM crawl_log c JOIN uh ON c.host = uh.host AND uh.host <> '' GROUP BY uh.unit_id),
docs AS (SELECT uh.unit_id, count(DISTINCT d.file_hash) AS n_documents FROM download_log d JOIN uh ON d.host = uh.host AND uh.host <> '' GROUP BY uh.unit_id), furls AS (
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
),
att AS (SELECT DISTINCT d.url, u.unit_id FROM dom d JOIN unit_domains u ON lower(u.domain) = d.domain),
failed AS (SELECT unit_id, count(DISTINCT url) AS n_failed_urls FROM att GROUP BY unit_id),
att_docs AS (SELECT DISTINCT uh.unit_id, d.relative_path AS path, d.file_hash
             FROM download_log d JOIN uh ON d.host = uh.host AND uh.host <> ''),
checked AS (
    SELECT a.unit_id, a.path, t.file_hash AS t_hash, t.pages,
           contains(lower(array_to_string(t.pages[1:3], chr(12))), 'summary of benefits and coverage') AS is_match
    FROM att_docs a LEFT JOIN texts t USING (file_hash)
),
bad_paths AS (SELECT DISTINCT path FROM checked WHERE t_hash IS NULL OR pages IS NULL),
verdicts AS (SELECT unit_id, path, bool_or(is_match) AS is_match FROM checked
             WHERE path NOT IN (SELECT path FROM bad_paths) GROUP BY unit_id, path),
matches AS (SELECT unit_id, count(*) FILTER (WHERE is_match) AS n_matches FROM verdicts GROUP BY unit_id),
s AS (
    SELECT u.unit_id, u.start_url IS NOT NULL AS has_start_url,
           CAST(coalesce(p.n_pages, 0) AS BIGINT) AS n_pages,
           CAST(coalesce(d.n_documents, 0) AS BIGINT) AS n_documents,
           CAST(coalesce(m.n_matches, 0) AS BIGINT) AS n_matches,
           CAST(coalesce(f.n_failed_urls, 0) AS BIGINT) AS n_failed_urls
    FROM unit_state u LEFT JOIN pages p USING (unit_id) LEFT JOIN docs d USING (unit_id)
         LEFT JOIN matches m USING (unit_id) LEFT JOIN failed f USING (unit_id)
),
states AS (SELECT unit_id, min(state) AS state FROM unit_state GROUP BY unit_id)
SELECT st.state,
       count(*) AS n_units,
       count(*) FILTER (WHERE s.has_start_url) AS n_with_start_url,
       count(*) FILTER (WHERE s.n_pages > 0) AS n_crawled,
       count(*) FILTER (WHERE s.n_documents > 0) AS n_with_documents,
       count(*) FILTER (WHERE s.n_matches > 0) AS n_matched
FROM s LEFT JOIN states st USING (unit_id)
GROUP BY st.state
