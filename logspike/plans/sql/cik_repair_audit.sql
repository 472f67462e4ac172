-- uses: requests
SELECT
    cik,
    count(*) AS requests,
    count(*) FILTER (length(raw_cik) > 9) AS overlong,
    count(*) FILTER (length(raw_cik) <= 9 AND accession_cik = cik) AS confirmed,
    count(*) FILTER (length(raw_cik) <= 9 AND accession_cik <> cik) AS contradicted
FROM requests
WHERE source = 'archive'
GROUP BY cik
