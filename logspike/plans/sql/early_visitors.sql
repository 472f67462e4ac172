-- uses: topic_requests, spikes
WITH onset AS (
    SELECT * FROM spikes s
    WHERE NOT EXISTS (
        SELECT 1 FROM spikes earlier
        WHERE earlier.cik = s.cik
            AND earlier.stream_start < s.stream_start
            AND earlier.stream_start >= s.stream_start - INTERVAL 60 MINUTE
    )
)
SELECT
    ip,
    count(DISTINCT (o.cik, o.stream_start)) FILTER (o.cik IS NOT NULL) AS onsets,
    count(DISTINCT o.cik) AS onset_companies,
    count(DISTINCT r.cik) AS companies_read
FROM topic_requests r
LEFT JOIN onset o
    ON o.cik = r.cik
    AND r.event_time >= o.stream_start - INTERVAL 60 MINUTE
    AND r.event_time < o.stream_start
WHERE ip <> '' AND crawler = 0
GROUP BY ip
HAVING onsets > 0
