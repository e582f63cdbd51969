-- Crawl-log rows timed before the start of their run.
WITH c AS (SELECT *, try_strptime(run_id, '%Y-%m-%d_%H%M') AS start FROM crawl_log)
SELECT url, host, run_id, logged_at, CAST(date_diff('second', logged_at, start) AS BIGINT) AS lag_seconds
FROM c WHERE logged_at < start
