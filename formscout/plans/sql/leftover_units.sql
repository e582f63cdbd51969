-- Units not yet scraped, flagging start URLs that end in '.pdf'.
SELECT unit_id, name, start_url, coalesce(ends_with(start_url, '.pdf'), false) AS pdf_start
FROM unit_state WHERE is_scraped = false
