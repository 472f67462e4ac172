-- uses: topic_requests
-- The windows closed by a job that is stopped minutes_left before the last arrival and restarted.
WITH runs AS (
    SELECT
        *,
        arrived_at + to_minutes(minutes_left)
            < (SELECT make_timestamp(epoch_us(max(arrived_at))) FROM log_topic) AS in_first_run
    FROM (SELECT *, unnest([8, 1440]) AS minutes_left FROM topic_requests)
), marked AS (
    SELECT
        *,
        coalesce(
            window_start + INTERVAL 330 SECOND <= max(event_time) FILTER (in_first_run) OVER stop,
            false
        ) AS closed_by_first_run,
        window_start + INTERVAL 330 SECOND <= max(event_time) OVER stop AS closed
    FROM runs
    WINDOW stop AS (PARTITION BY minutes_left)
)
SELECT
    minutes_left, closed_by_first_run, cik, count(*) AS stream_count,
    window_start AS stream_start, window_start + INTERVAL 5 MINUTE AS stream_end,
    strftime(window_start, '%H:%M:%S') AS start_time,
    strftime(window_start + INTERVAL 5 MINUTE, '%H:%M:%S') AS end_time
FROM marked
WHERE closed AND (in_first_run OR NOT closed_by_first_run)
GROUP BY minutes_left, closed_by_first_run, window_start, cik
