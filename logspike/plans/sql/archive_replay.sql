-- uses: archive_requests
WITH horizons AS (
    SELECT
        file_name,
        max(max(event_time)) OVER (ORDER BY file_name) - INTERVAL 330 SECOND AS closed_until
    FROM archive_requests
    GROUP BY file_name
), closings AS (
    SELECT window_start, min(file_name) AS closing_file
    FROM (SELECT DISTINCT window_start FROM archive_requests)
    JOIN horizons ON window_start <= closed_until
    GROUP BY window_start
), counts AS (
    SELECT
        window_start AS stream_start, window_start + INTERVAL 5 MINUTE AS stream_end,
        strftime(window_start, '%H:%M:%S') AS start_time,
        strftime(window_start + INTERVAL 5 MINUTE, '%H:%M:%S') AS end_time,
        cik, closing_file, count(*) AS stream_count
    FROM archive_requests JOIN closings USING (window_start)
    WHERE file_name <= closing_file
    GROUP BY window_start, cik, closing_file
)
SELECT
    stream_start, stream_end, cik AS stream_cik, stream_count, start_time, end_time, cik,
    avg_cnt, 4 * avg_cnt AS big_cnt, closing_file AS file_name
FROM counts JOIN stored_baseline USING (start_time, end_time, cik)
WHERE stream_count > 4 * avg_cnt
