-- uses: topic_requests
WITH opened AS (
    SELECT
        *,
        event_time > lag(event_time) OVER (PARTITION BY cik ORDER BY event_time)
            + INTERVAL 60 SECOND
            AS opens
    FROM topic_requests
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY cik ORDER BY event_time) AS burst
    FROM opened
)
SELECT
    cik, min(event_time) AS first_time, max(event_time) AS last_time,
    count(*) AS requests, count(*) FILTER (crawler = 1) AS crawler_requests
FROM numbered
GROUP BY cik, burst
HAVING count(*) >= 10
    AND last_time + INTERVAL 90 SECOND <= (SELECT max(event_time) FROM topic_requests)
