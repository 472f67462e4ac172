-- uses: topic_requests, spikes
WITH debuts AS (
    SELECT cik, accession, min(window_start) AS debut
    FROM requests
    WHERE accession <> ''
    GROUP BY ALL
), reads AS (
    SELECT *, debut > window_start - INTERVAL 24 HOUR AS fresh
    FROM topic_requests LEFT JOIN debuts USING (cik, accession)
)
SELECT
    stream_start, s.cik, stream_count,
    count(DISTINCT accession) FILTER (fresh) AS fresh_filings,
    count(*) FILTER (fresh) AS fresh_requests,
    2 * fresh_requests >= stream_count AS explained
FROM spikes s JOIN reads r ON r.window_start = s.stream_start AND r.cik = s.cik
GROUP BY stream_start, s.cik, stream_count
