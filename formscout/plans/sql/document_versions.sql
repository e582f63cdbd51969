-- Per stored path of the download log: smallest URL, distinct runs, distinct contents,
-- first and last run, and whether more than one content was stored under the path.
SELECT relative_path,
       min(url) AS url,
       count(DISTINCT run_id) AS n_runs,
       count(DISTINCT file_hash) AS n_versions,
       min(run_id) AS first_run,
       max(run_id) AS last_run,
       count(DISTINCT file_hash) > 1 AS changed
FROM download_log
WHERE relative_path IS NOT NULL
GROUP BY relative_path
