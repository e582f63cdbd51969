-- Search text of each unit to search.
SELECT unit_id,
       concat_ws(' ', name, state, 'employee health insurance',
                 '-site:wikipedia.org -site:facebook.com -site:linkedin.com -site:indeed.com -site:glassdoor.com -site:google.com') AS query
FROM unit_state
WHERE start_url IS NULL AND external_domain IS NULL
