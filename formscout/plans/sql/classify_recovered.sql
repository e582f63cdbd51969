-- Retried URLs judged by the stricter recovery rule.
WITH judged AS (
    SELECT DISTINCT r.url,
           coalesce(contains(r.headers['content-type'], 'application/pdf'), false)
           AND coalesce(len(list_filter(t.pages, lambda p: coalesce(contains(p, 'Summary of Benefits and Coverage (SBC)'), false))) > 0, false) AS is_hit
    FROM responses r LEFT JOIN texts t ON t.file_hash = md5(r.body)
    WHERE r.attempt = 2 AND r.status = 200
)
SELECT url, is_hit FROM judged
