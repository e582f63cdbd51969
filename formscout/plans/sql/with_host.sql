-- Network location of each unit's start URL, '' when there is none.
SELECT unit_id, coalesce(regexp_extract(start_url, '^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#]*)', 1), '') AS host
FROM unit_state
