-- uses: archive_counts
SELECT
    w.window_start AS stream_start, cik, w.cnt AS stream_count,
    count(*) AS history_days, avg(past.cnt) AS avg_cnt
FROM archive_counts w JOIN archive_counts past USING (cik, start_time)
WHERE w.log_date - past.log_date BETWEEN 1 AND 14
GROUP BY w.window_start, cik, w.cnt
HAVING w.cnt * count(*) > 4 * sum(past.cnt)
