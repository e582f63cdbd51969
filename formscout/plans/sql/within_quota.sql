-- The first 100 calls that returned, by unit and time.
SELECT unit_id, searched_at FROM search_responses
WHERE error IS NULL
ORDER BY unit_id, searched_at
LIMIT 100
