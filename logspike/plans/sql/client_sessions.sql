-- uses: archive_requests
WITH opened AS (
    SELECT *, event_time > lag(event_time) OVER client + INTERVAL 30 MINUTE AS opens
    FROM archive_requests
    WHERE ip <> ''
    WINDOW client AS (PARTITION BY ip ORDER BY event_time)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY ip ORDER BY event_time) AS visit
    FROM opened
)
SELECT
    ip, min(event_time) AS session_start, max(event_time) AS session_end,
    count(*) AS requests, count(DISTINCT cik) AS companies_read
FROM numbered
GROUP BY ip, visit
