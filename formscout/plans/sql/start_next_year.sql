-- This year's roster against last year's units.
WITH cleaned AS (
    SELECT ID || PLANT AS unit_id,
           coalesce(regexp_replace(MNAME1, '[\t\n\v\f\r \x{85}\p{Z}]+$', ''), '') AS name1,
           coalesce(regexp_replace(MNAME2, '[\t\n\v\f\r \x{85}\p{Z}]+$', ''), '') AS name2,
           coalesce(ST, '') AS state
    FROM roster
    WHERE ID IS NOT NULL AND PLANT IS NOT NULL
),
this_year AS (
    SELECT unit_id, name1 || ' ' || name2 AS name
    FROM (SELECT *, row_number() OVER (PARTITION BY unit_id ORDER BY name1, name2, state) AS rn FROM cleaned)
    WHERE rn = 1
)
SELECT coalesce(n.unit_id, o.unit_id) AS unit_id,
       CASE WHEN o.unit_id IS NULL THEN 'new' WHEN n.unit_id IS NULL THEN 'gone'
            WHEN n.name <> o.name THEN 'renamed' ELSE 'kept' END AS status,
       coalesce(n.name, o.name) AS name, o.start_url, o.external_domain
FROM this_year n FULL JOIN unit_state o ON n.unit_id = o.unit_id
