-- Each captured document registered once, by URL hash.
WITH docs AS (
    SELECT url, any_value(md5(body)) AS file_hash FROM responses
    WHERE attempt = 1 AND status = 200 AND coalesce(contains(lower(headers['content-type']), 'pdf'), false)
    GROUP BY url
), seg AS (
    SELECT url, file_hash,
           regexp_extract(regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//[^/?#]*([^?#]*)', 1), '[^/]*$') AS last
    FROM docs
)
SELECT url,
       'full/' || sha1(url) || CASE WHEN regexp_matches(last, '\.[^.]+$') THEN regexp_extract(last, '(\.[^.]+)$', 1) ELSE '' END AS relative_path,
       file_hash,
       CASE WHEN url IN (SELECT url FROM download_log) THEN 'uptodate' ELSE 'downloaded' END AS download_status
FROM seg
