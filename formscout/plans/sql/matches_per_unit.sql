-- Matching paths per unit with at least one verdict.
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
)
SELECT unit_id, count(*) FILTER (WHERE is_match) AS n_matches FROM verdicts GROUP BY unit_id
