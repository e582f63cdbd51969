-- Units with a match against their distinct start URLs (null counts once).
WITH m AS (SELECT * FROM unit_state WHERE match_count > 0),
c AS (SELECT count(*) AS n_units,
             count(DISTINCT start_url) + CASE WHEN count(*) FILTER (WHERE start_url IS NULL) > 0 THEN 1 ELSE 0 END AS n_start_urls
      FROM m)
SELECT CAST(n_units AS BIGINT) AS n_units, CAST(n_start_urls AS BIGINT) AS n_start_urls,
       CAST(n_units - n_start_urls AS BIGINT) AS n_shared FROM c
