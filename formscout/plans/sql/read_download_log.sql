-- Document-log rows with their full path under 'store'.
SELECT url, relative_path, file_hash, download_status, host, run_id, 'store/' || relative_path AS full_path
FROM download_log
