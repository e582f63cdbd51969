-- Contents stored under several URLs or attributed to several units.
WITH uh AS (
    SELECT unit_id, start_url, coalesce(regexp_extract(start_url, '^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#]*)', 1), '') AS host
    FROM unit_state
),
urls AS (SELECT file_hash, count(DISTINCT url) AS n_urls FROM download_log GROUP BY file_hash),
units AS (SELECT d.file_hash, count(DISTINCT uh.unit_id) AS n_units
          FROM download_log d JOIN uh ON d.host = uh.host AND uh.host <> '' GROUP BY d.file_hash)
SELECT u.file_hash, u.n_urls, CAST(coalesce(n.n_units, 0) AS BIGINT) AS n_units
FROM urls u LEFT JOIN units n USING (file_hash)
WHERE u.n_urls >= 2 OR coalesce(n.n_units, 0) >= 2
