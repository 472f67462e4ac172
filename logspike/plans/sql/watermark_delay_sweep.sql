-- uses: arrivals
WITH delays AS (
    SELECT unnest([0, 30, 120, 600, 3600, 21600]) AS delay_seconds
), windows AS (
    SELECT
        delay_seconds, count(*) AS cnt,
        count(*) FILTER (window_start + to_seconds(300 + delay_seconds) <= horizon) AS late
    FROM (SELECT *, unnest((SELECT list(delay_seconds) FROM delays)) AS delay_seconds FROM arrivals)
    GROUP BY delay_seconds, window_start, cik
)
SELECT
    delay_seconds,
    coalesce(sum(cnt), 0)::BIGINT AS requests,
    coalesce(sum(late), 0)::BIGINT AS late_requests,
    count(*) FILTER (late > 0) AS affected_windows,
    count(*) FILTER (late = cnt) AS lost_windows
FROM delays LEFT JOIN windows USING (delay_seconds)
GROUP BY delay_seconds
