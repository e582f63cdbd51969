-- The 50 matching units whose start URL is shared most.
WITH shared AS (
    SELECT unit_id, start_url,
           CASE WHEN start_url IS NULL THEN NULL
                ELSE count(source_id) OVER (PARTITION BY start_url) END AS n_sharing
    FROM unit_state WHERE match_count > 0
)
SELECT CAST(row_number() OVER (ORDER BY n_sharing DESC NULLS LAST, start_url DESC NULLS LAST, unit_id ASC NULLS LAST) AS INTEGER) AS position,
       unit_id, start_url, CAST(n_sharing AS BIGINT) AS n_sharing
FROM shared
ORDER BY n_sharing DESC NULLS LAST, start_url DESC NULLS LAST, unit_id ASC NULLS LAST
LIMIT 50
