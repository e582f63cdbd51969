-- The next 30 units to crawl.
SELECT unit_id, start_url FROM unit_state
WHERE start_url IS NOT NULL AND is_scraped = false
ORDER BY unit_id LIMIT 30
