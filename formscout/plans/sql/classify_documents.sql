-- Texts whose first three pages contain the title, ignoring case.
SELECT file_hash,
       contains(lower(array_to_string(pages[1:3], chr(12))), 'summary of benefits and coverage') AS is_match
FROM texts WHERE pages IS NOT NULL
