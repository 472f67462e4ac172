-- uses: archive_requests
WITH reads AS (
    SELECT *, min(event_time) OVER (PARTITION BY cik, accession) AS first_seen
    FROM archive_requests
    WHERE accession <> ''
), filings AS (
    SELECT
        cik, accession, count(DISTINCT nullif(ip, '')) AS clients, count(*) AS requests, first_seen,
        count(*) FILTER (event_time < first_seen + INTERVAL 24 HOUR) AS first_day_requests
    FROM reads
    GROUP BY cik, accession, first_seen
)
SELECT
    cik,
    row_number() OVER (PARTITION BY cik ORDER BY clients DESC, requests DESC, accession)::INTEGER
        AS "position",
    accession, clients, requests, first_seen, first_day_requests
FROM filings
QUALIFY "position" <= 3
