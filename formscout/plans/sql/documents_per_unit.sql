-- Distinct attributed contents per unit.
WITH uh AS (
    SELECT unit_id, start_url, coalesce(regexp_extract(start_url, '^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#]*)', 1), '') AS host
    FROM unit_state
),
pages AS (SELECT uh.unit_id, count(c.url) AS n_pages FROM crawl_log c JOIN uh ON c.host = uh.host AND uh.host <> '' GROUP BY uh.unit_id),
docs AS (SELECT uh.unit_id, count(DISTINCT d.file_hash) AS n_documents FROM download_log d JOIN uh ON d.host = uh.host AND uh.host <> '' GROUP BY uh.unit_id)
SELECT unit_id, n_documents FROM docs
