-- Export plan with unique target paths under 'export'.
WITH uh AS (
    SELECT unit_id, start_url, coalesce(regexp_extract(start_url, '^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#]*)', 1), '') AS host
    FROM unit_state
),
att AS (SELECT DISTINCT uh.unit_id, d.relative_path AS path, d.file_hash
        FROM download_log d JOIN uh ON d.host = uh.host AND uh.host <> ''),
checked AS (
    SELECT a.unit_id, a.path, t.file_hash AS t_hash, t.pages,
           contains(lower(array_to_string(t.pages[1:3], chr(12))), 'summary of benefits and coverage') AS is_match
    FROM att a LEFT JOIN texts t USING (file_hash)
),
bad_paths AS (SELECT DISTINCT path FROM checked WHERE t_hash IS NULL OR pages IS NULL),
verdicts AS (
    SELECT unit_id, path, bool_or(is_match) AS is_match FROM checked
    WHERE path NOT IN (SELECT path FROM bad_paths) GROUP BY unit_id, path
),
docs AS (SELECT DISTINCT uh.unit_id, d.relative_path AS path, d.url
         FROM download_log d JOIN uh ON d.host = uh.host AND uh.host <> ''),
matched AS (
    SELECT DISTINCT v.unit_id, v.path, d.url
    FROM verdicts v JOIN docs d ON d.unit_id = v.unit_id AND d.path = v.path
    WHERE v.is_match
),
names AS (SELECT unit_id, min(name) AS name FROM unit_state GROUP BY unit_id),
numbered AS (
    SELECT m.unit_id, m.path, m.url, n.name,
           CAST(row_number() OVER (PARTITION BY m.unit_id ORDER BY m.path, m.url) - 1 AS INTEGER) AS match_index
    FROM matched m LEFT JOIN names n USING (unit_id)
),
s1 AS (SELECT *, regexp_extract(coalesce(url, ''), '[^/]*$') AS s FROM numbered),
s2 AS (SELECT *, CASE WHEN regexp_matches(s, '\?.') THEN regexp_replace(regexp_replace(s, '\?.*$', ''), '(?i)\.ashx$', '') ELSE s END AS t FROM s1),
named AS (
    SELECT unit_id, path, url, name, match_index,
           CASE WHEN url IS NULL OR url = '' THEN
                     regexp_replace(name, '^[\t\n\v\f\r \x{85}\p{Z}]+|[\t\n\v\f\r \x{85}\p{Z}]+$', '', 'g') || '_SBC_' || CAST(match_index AS VARCHAR) || '.pdf'
                WHEN strpos(t, '.') = 0 THEN t || '.pdf'
                WHEN lower(regexp_extract(t, '[^.]*$')) = 'pdf' THEN t
                ELSE replace(regexp_replace(t, '\.[^.]*$', ''), '.', '') || '.pdf' END AS clean_name
    FROM s2
),
targets AS (SELECT *, 'export/' || unit_id || '/' || clean_name AS base FROM named),
dups AS (SELECT *, row_number() OVER (PARTITION BY unit_id, base ORDER BY match_index) - 1 AS k FROM targets)
SELECT unit_id, path, url, match_index, clean_name,
       CASE WHEN k = 0 THEN base
            ELSE regexp_replace(base, '(?i)\.pdf$', '') || '_' || CAST(k AS VARCHAR) || regexp_extract(base, '(?i)(\.pdf)$', 1) END AS target_path
FROM dups
