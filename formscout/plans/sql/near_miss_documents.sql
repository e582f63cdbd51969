-- Texts whose first three pages miss the title as a plain substring (ignoring case,
-- pages joined by a form feed) but where one page holds it once runs of white space
-- are collapsed; page = the first such page (from 1), n_paths = distinct stored
-- paths of the content in the download log.
WITH tests AS (
    SELECT file_hash,
           contains(lower(array_to_string(pages[1:3], chr(12))),
                    'summary of benefits and coverage') AS strict,
           list_position(
               list_transform(pages[1:3], lambda p:
                   coalesce(contains(regexp_replace(lower(p), '[ \t\n\x0B\f\r]+', ' ', 'g'),
                                     'summary of benefits and coverage'), false)),
               true) AS page
    FROM texts
    WHERE pages IS NOT NULL
), paths AS (
    SELECT file_hash, count(DISTINCT relative_path) AS n_paths
    FROM download_log
    WHERE relative_path IS NOT NULL
    GROUP BY file_hash
)
SELECT t.file_hash, CAST(t.page AS INTEGER) AS page, CAST(coalesce(p.n_paths, 0) AS BIGINT) AS n_paths
FROM tests t LEFT JOIN paths p USING (file_hash)
WHERE NOT t.strict AND t.page IS NOT NULL
