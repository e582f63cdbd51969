-- Logged pages on hosts matching 'edportal'.
SELECT url, host, CASE WHEN content_type LIKE 'b''%''' AND length(content_type) >= 3 THEN substr(content_type, 3, length(content_type) - 3) ELSE content_type END AS content_type, run_id
FROM crawl_log WHERE regexp_matches(host, 'edportal')
