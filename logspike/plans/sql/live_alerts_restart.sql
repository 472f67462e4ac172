-- uses: two_runs
SELECT
    stream_start, stream_end, cik AS stream_cik, stream_count,
    start_time, end_time, cik, avg_cnt, 4 * avg_cnt AS big_cnt
FROM two_runs JOIN stored_baseline USING (start_time, end_time, cik)
WHERE minutes_left = 8 AND stream_count > 4 * avg_cnt
