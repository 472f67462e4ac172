-- uses: topic_requests, spikes
SELECT
    stream_start, s.cik, big_cnt,
    row_number() OVER (PARTITION BY stream_start, s.cik ORDER BY arrived_at, id) AS trigger_count,
    id AS record_id, arrived_at
FROM spikes s JOIN topic_requests r ON r.window_start = s.stream_start AND r.cik = s.cik
QUALIFY trigger_count > big_cnt AND (trigger_count = 1 OR trigger_count - 1 <= big_cnt)
