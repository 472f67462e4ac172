-- uses: rebuilt_baseline
SELECT
    start_time, end_time, cik,
    coalesce(max(rebuilt), max(kept)) AS avg_cnt,
    max(kept) AS previous_avg_cnt,
    CASE WHEN count(kept) = 0 THEN 'inserted' WHEN count(rebuilt) = 0 THEN 'kept' ELSE 'updated' END
        AS action
FROM (
    SELECT start_time, end_time, cik, avg_cnt AS kept, NULL AS rebuilt FROM stored_baseline
    UNION ALL
    SELECT start_time, end_time, cik, NULL, avg_cnt FROM rebuilt_baseline
)
GROUP BY start_time, end_time, cik
