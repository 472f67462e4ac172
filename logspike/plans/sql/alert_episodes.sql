-- uses: distinct_alerts
WITH opened AS (
    SELECT *, stream_start > lag(stream_start) OVER company + INTERVAL 300 SECOND AS opens
    FROM distinct_alerts
    WINDOW company AS (PARTITION BY cik ORDER BY stream_start)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY cik ORDER BY stream_start) AS episode
    FROM opened
)
SELECT
    cik,
    min(stream_start) AS episode_start,
    max(stream_start) + INTERVAL 300 SECOND AS episode_end,
    count(*) AS alerts,
    sum(stream_count)::BIGINT AS requests,
    max(stream_count) AS peak_count,
    first(stream_start ORDER BY stream_count DESC, stream_start) AS peak_start
FROM numbered
GROUP BY cik, episode
