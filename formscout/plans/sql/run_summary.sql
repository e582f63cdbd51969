-- Per run: pages, hosts, documents by status, and failures.
WITH furls AS (
    SELECT url, run_id FROM (SELECT regexp_replace(line, '^[\t\n\v\f\r \x{85}\p{Z}]+|[\t\n\v\f\r \x{85}\p{Z}]+$', '', 'g') AS url, run_id FROM failure_log)
    WHERE regexp_matches(url, '^[hH][tT][tT][pP][sS]?://[^/?#\s]')
),
p AS (SELECT run_id, count(*) AS n_pages, count(DISTINCT host) AS n_hosts FROM crawl_log GROUP BY run_id),
d AS (SELECT run_id, count(*) FILTER (WHERE download_status = 'downloaded') AS n_downloaded,
             count(*) FILTER (WHERE download_status = 'uptodate') AS n_uptodate FROM download_log GROUP BY run_id),
f AS (SELECT run_id, count(*) AS n_failures FROM furls GROUP BY run_id),
runs AS (SELECT run_id FROM p UNION SELECT run_id FROM d UNION SELECT run_id FROM f)
SELECT r.run_id,
       CAST(coalesce(p.n_pages, 0) AS BIGINT) AS n_pages, CAST(coalesce(p.n_hosts, 0) AS BIGINT) AS n_hosts,
       CAST(coalesce(d.n_downloaded, 0) AS BIGINT) AS n_downloaded, CAST(coalesce(d.n_uptodate, 0) AS BIGINT) AS n_uptodate,
       CAST(coalesce(f.n_failures, 0) AS BIGINT) AS n_failures
FROM runs r LEFT JOIN p USING (run_id) LEFT JOIN d USING (run_id) LEFT JOIN f USING (run_id)
