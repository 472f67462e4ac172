-- uses: judged_windows, rebuilt_baseline
SELECT
    stream_start, cik, stream_count, w.avg_cnt AS stored_avg_cnt, b.avg_cnt AS rebuilt_avg_cnt,
    CASE
        WHEN (stream_count > 4 * w.avg_cnt) IS NOT TRUE THEN 'gained'
        WHEN (stream_count > 4 * b.avg_cnt) IS NOT TRUE THEN 'lost'
        ELSE 'kept'
    END AS change
FROM judged_windows w LEFT JOIN rebuilt_baseline b USING (start_time, end_time, cik)
WHERE stream_count > 4 * least(w.avg_cnt, b.avg_cnt)
