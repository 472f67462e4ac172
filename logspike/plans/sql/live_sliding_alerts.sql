-- uses: topic_requests
WITH windows AS (
    SELECT stream_start, cik, count(*) AS stream_count
    FROM (
        SELECT cik, date_trunc('minute', event_time) - to_minutes(unnest(range(5))) AS stream_start
        FROM topic_requests
    )
    GROUP BY ALL
), slotted AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, stream_start + INTERVAL 150 SECOND) AS slot
    FROM windows
)
SELECT stream_start, stream_start + INTERVAL 5 MINUTE AS stream_end, w.cik, stream_count, avg_cnt
FROM slotted w JOIN stored_baseline b
    ON b.cik = w.cik
    AND b.start_time = strftime(slot, '%H:%M:%S')
    AND b.end_time = strftime(slot + INTERVAL 5 MINUTE, '%H:%M:%S')
WHERE stream_count > 4 * avg_cnt
    AND stream_start + INTERVAL 330 SECOND <= (SELECT max(event_time) FROM topic_requests)
