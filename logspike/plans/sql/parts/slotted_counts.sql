-- uses: requests
SELECT
    source, window_start, log_date, cik, count(*) AS cnt,
    window_start + INTERVAL 5 MINUTE AS window_end,
    strftime(window_start, '%H:%M:%S') AS start_time,
    strftime(window_start + INTERVAL 5 MINUTE, '%H:%M:%S') AS end_time
FROM requests
WHERE event_time IS NOT NULL
GROUP BY source, window_start, log_date, cik
