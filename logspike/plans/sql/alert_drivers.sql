-- uses: topic_requests, spikes
WITH behind AS (
    SELECT
        stream_start, s.cik, stream_count, crawler, code,
        nullif(ip, '') AS client, nullif(accession, '') AS filing
    FROM spikes s JOIN topic_requests r ON r.window_start = s.stream_start AND r.cik = s.cik
), tallied AS (
    SELECT
        *,
        count(client) OVER (PARTITION BY stream_start, cik, client) AS by_client,
        count(filing) OVER (PARTITION BY stream_start, cik, filing) AS by_filing
    FROM behind
)
SELECT
    stream_start, cik, stream_count,
    count(DISTINCT client) AS clients,
    first(client ORDER BY by_client DESC, client) AS top_ip,
    max(by_client) AS top_ip_requests,
    first(filing ORDER BY by_filing DESC, filing) AS top_accession,
    max(by_filing) AS top_accession_requests,
    count(*) FILTER (crawler = 1) AS crawler_requests,
    count(*) FILTER (code >= 400) AS failed_requests
FROM tallied
GROUP BY stream_start, cik, stream_count
