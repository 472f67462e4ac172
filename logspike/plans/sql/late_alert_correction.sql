-- uses: arrivals, spikes
SELECT
    stream_start, s.cik, stream_count,
    count(*) FILTER (horizon IS NULL OR stream_end + INTERVAL 30 SECOND > horizon) AS on_time_count,
    big_cnt,
    CASE
        WHEN on_time_count <= big_cnt THEN 'inserted'
        WHEN on_time_count = stream_count THEN 'confirmed'
        ELSE 'corrected'
    END AS action
FROM spikes s JOIN arrivals r ON r.window_start = s.stream_start AND r.cik = s.cik
GROUP BY stream_start, s.cik, stream_count, big_cnt
