-- Rows breaking the unit table's not-null and uniqueness rules.
WITH g AS (
    SELECT unit_id, count(*) AS n, count(*) FILTER (WHERE name IS NULL) AS n_null_name
    FROM unit_state GROUP BY unit_id
)
SELECT unit_id, 'null_unit_id' AS rule, CAST(n AS BIGINT) AS n_rows FROM g WHERE unit_id IS NULL
UNION ALL
SELECT unit_id, 'null_name', CAST(n_null_name AS BIGINT) FROM g WHERE n_null_name > 0
UNION ALL
SELECT unit_id, 'duplicate_unit_id', CAST(n AS BIGINT) FROM g WHERE unit_id IS NOT NULL AND n > 1
