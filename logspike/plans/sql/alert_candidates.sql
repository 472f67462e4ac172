-- uses: judged_windows
SELECT
    stream_start, cik, stream_count, avg_cnt, big_cnt,
    CASE
        WHEN avg_cnt IS NULL THEN 'no_baseline'
        WHEN stream_count > big_cnt THEN 'alert'
        ELSE 'normal'
    END AS status
FROM judged_windows
