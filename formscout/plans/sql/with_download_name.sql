-- File name of each retried download.
SELECT DISTINCT url, CASE WHEN contains(coalesce(headers['content-disposition'], ''), 'filename=')
          THEN regexp_extract(
                 CASE WHEN regexp_matches(substr(headers['content-disposition'], strpos(headers['content-disposition'], 'filename=') + 9), '^".*"$')
                      THEN substr(substr(headers['content-disposition'], strpos(headers['content-disposition'], 'filename=') + 9), 2,
                                  length(substr(headers['content-disposition'], strpos(headers['content-disposition'], 'filename=') + 9)) - 2)
                      ELSE substr(headers['content-disposition'], strpos(headers['content-disposition'], 'filename=') + 9) END,
                 '[^/]*$')
          ELSE regexp_extract(url, '[^/]*$') END AS filename
FROM responses WHERE attempt = 2 AND status = 200
