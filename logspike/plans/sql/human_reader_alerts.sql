-- uses: requests
WITH counts AS (
    SELECT source, window_start, cik, count(DISTINCT ip) AS readers
    FROM requests
    WHERE event_time IS NOT NULL AND cik IS NOT NULL
        AND ip <> '' AND crawler = 0 AND code BETWEEN 200 AND 299
    GROUP BY ALL
)
SELECT
    window_start AS stream_start, cik, readers,
    avg(readers) FILTER (source = 'archive') OVER (PARTITION BY cik, window_start::TIME)
        AS avg_readers
FROM counts
QUALIFY source = 'topic' AND readers > 4 * avg_readers
