-- uses: spikes, topic_requests, archive_requests
WITH readers AS (
    SELECT DISTINCT
        window_start AS stream_start, cik, ip,
        NOT EXISTS (
            SELECT 1 FROM archive_requests a WHERE a.cik = t.cik AND a.ip = t.ip AND a.crawler = 0
        ) AS newcomer
    FROM topic_requests t
    WHERE ip <> '' AND crawler = 0
)
SELECT
    stream_start, cik, stream_count, count(ip) AS readers, count(*) FILTER (newcomer) AS newcomers
FROM spikes LEFT JOIN readers USING (stream_start, cik)
GROUP BY stream_start, cik, stream_count
