-- uses: slotted_counts, topic_requests
SELECT
    window_start AS stream_start, window_end AS stream_end, cik, cnt AS stream_count,
    start_time, end_time,
    window_end + INTERVAL 30 SECOND <= (SELECT max(event_time) FROM topic_requests) AS closed
FROM slotted_counts
WHERE source = 'topic' AND cik IS NOT NULL
