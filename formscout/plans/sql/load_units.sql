-- The unit table built from the raw roster.
WITH cleaned AS (
    SELECT ID || PLANT AS unit_id, ID AS source_id, PLANT AS plant,
           coalesce(regexp_replace(MNAME1, '[\t\n\v\f\r \x{85}\p{Z}]+$', ''), '') AS name1,
           coalesce(regexp_replace(MNAME2, '[\t\n\v\f\r \x{85}\p{Z}]+$', ''), '') AS name2,
           coalesce(ST, '') AS state
    FROM roster
    WHERE ID IS NOT NULL AND PLANT IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY unit_id ORDER BY name1, name2, state, source_id, plant) AS rn
    FROM cleaned
)
SELECT unit_id, source_id, plant, name1, name2, state, name1 || ' ' || name2 AS name,
       CAST(NULL AS VARCHAR) AS start_url, false AS is_searched, false AS is_scraped,
       CAST(NULL AS BIGINT) AS page_count, CAST(NULL AS BIGINT) AS document_count,
       CAST(NULL AS BIGINT) AS match_count
FROM ranked WHERE rn = 1
