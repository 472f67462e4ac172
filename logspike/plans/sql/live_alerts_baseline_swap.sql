-- uses: two_runs, rebuilt_baseline
WITH baselines AS (
    SELECT start_time, end_time, cik, avg_cnt, 'stored' AS baseline FROM stored_baseline
    UNION ALL
    SELECT start_time, end_time, cik, avg_cnt, 'rebuilt' FROM rebuilt_baseline
)
SELECT
    stream_start, stream_end, cik AS stream_cik, stream_count,
    start_time, end_time, cik, avg_cnt, 4 * avg_cnt AS big_cnt, baseline
FROM two_runs JOIN baselines USING (start_time, end_time, cik)
WHERE minutes_left = 1440
    AND closed_by_first_run = (baseline = 'stored')
    AND stream_count > 4 * avg_cnt
