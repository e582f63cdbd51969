-- Texts whose pages contain the suffixed title (case-sensitive).
SELECT file_hash,
       coalesce(len(list_filter(pages, lambda p: coalesce(contains(p, 'Summary of Benefits and Coverage (SBC)'), false))) > 0, false) AS has_term
FROM texts
