-- uses: requests
SELECT
    lag(event_time) OVER in_time AS gap_start,
    event_time AS gap_end,
    date_diff('second', gap_start, gap_end) AS gap_seconds,
    date_diff('second', lag(window_start) OVER in_time, window_start) // 300 - 1 AS empty_windows
FROM requests
WHERE event_time IS NOT NULL
WINDOW in_time AS (ORDER BY event_time)
QUALIFY gap_seconds > 300
