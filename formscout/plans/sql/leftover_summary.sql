-- Count of unscraped units and of those starting at a PDF.
SELECT count(*) AS n_leftover,
       count(*) FILTER (WHERE coalesce(ends_with(start_url, '.pdf'), false)) AS n_pdf_start
FROM unit_state WHERE is_scraped = false
