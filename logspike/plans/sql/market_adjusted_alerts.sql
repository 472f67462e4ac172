-- uses: rebuilt_spikes, archive_counts
WITH live_totals AS (
    SELECT stream_start, sum(stream_count) AS total FROM topic_counts GROUP BY ALL
), usual_totals AS (
    SELECT start_time, sum(cnt) / count(DISTINCT log_date) AS usual FROM archive_counts GROUP BY ALL
)
SELECT
    stream_start, cik, stream_count, avg_cnt,
    total / usual AS surge,
    stream_count / avg_cnt / greatest(surge, 1) AS adjusted_ratio,
    adjusted_ratio - 4 > 1e-9 AS company_specific
FROM rebuilt_spikes JOIN live_totals USING (stream_start) JOIN usual_totals USING (start_time)
