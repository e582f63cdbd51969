-- Matching units sharing each matching unit's start URL.
WITH shared AS (
    SELECT unit_id, start_url,
           CASE WHEN start_url IS NULL THEN NULL
                ELSE count(source_id) OVER (PARTITION BY start_url) END AS n_sharing
    FROM unit_state WHERE match_count > 0
)
SELECT unit_id, start_url, CAST(n_sharing AS BIGINT) AS n_sharing FROM shared
