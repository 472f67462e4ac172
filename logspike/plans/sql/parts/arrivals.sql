-- uses: topic_requests
SELECT
    *,
    max(event_time) OVER (
        ORDER BY date_trunc('second', arrived_at)
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING
    ) AS horizon
FROM topic_requests
