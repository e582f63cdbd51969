-- Distinct failed URLs with the number of runs they failed in.
WITH furls AS (
    SELECT url, run_id FROM (SELECT regexp_replace(line, '^[\t\n\v\f\r \x{85}\p{Z}]+|[\t\n\v\f\r \x{85}\p{Z}]+$', '', 'g') AS url, run_id FROM failure_log)
    WHERE regexp_matches(url, '^[hH][tT][tT][pP][sS]?://[^/?#\s]')
)
SELECT url, count(DISTINCT run_id) AS n_runs FROM furls GROUP BY url
