-- uses: spikes
WITH nearby AS (
    SELECT *, stream_start + to_minutes(5 * step) AS window_start
    FROM (SELECT stream_start, cik, unnest(range(-6, 13))::INTEGER AS step FROM spikes)
)
SELECT n.*, coalesce(c.stream_count, 0) AS cnt, b.avg_cnt
FROM nearby n
LEFT JOIN topic_counts c ON c.cik = n.cik AND c.stream_start = n.window_start
LEFT JOIN stored_baseline b
    ON b.cik = n.cik
    AND b.start_time = strftime(n.window_start, '%H:%M:%S')
    AND b.end_time = strftime(n.window_start + INTERVAL 5 MINUTE, '%H:%M:%S')
