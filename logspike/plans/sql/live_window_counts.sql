-- uses: requests
WITH delivered AS (
    SELECT
        *,
        window_start + INTERVAL 330 SECOND AS closes_at,
        max(event_time) OVER () AS newest,
        max(event_time) OVER (
            ORDER BY arrived_at::DATE RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
        ) AS newest_before
    FROM requests
    WHERE source = 'topic' AND event_time IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, cik, count(*) AS cnt
FROM delivered
WHERE closes_at <= newest AND (newest_before IS NULL OR closes_at > newest_before)
GROUP BY window_start, cik
