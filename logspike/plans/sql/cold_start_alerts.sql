-- uses: judged_windows
WITH expected AS (
    SELECT
        stream_start, cik, stream_count,
        (SELECT avg(b.avg_cnt) FROM stored_baseline b WHERE b.cik = w.cik) AS company_mean,
        (
            SELECT avg(b.avg_cnt) FROM stored_baseline b
            WHERE b.cik IS NOT NULL AND b.start_time = w.start_time AND b.end_time = w.end_time
        ) AS slot_mean
    FROM judged_windows w
    WHERE w.avg_cnt IS NULL
)
SELECT
    stream_start, cik, stream_count,
    coalesce(company_mean, slot_mean) AS expected_cnt,
    CASE WHEN company_mean IS NULL THEN 'slot' ELSE 'company' END AS basis
FROM expected
WHERE stream_count - 4 * expected_cnt > 1e-9
