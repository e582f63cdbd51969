-- Units with neither a start URL nor an external domain.
SELECT unit_id, name, state FROM unit_state
WHERE start_url IS NULL AND external_domain IS NULL
