-- uses: slotted_counts
SELECT
    start_time, end_time, cik,
    sum(cnt)::BIGINT AS requests, count(*) AS active_days, sum(cnt) / count(*) AS avg_cnt
FROM slotted_counts
WHERE source = 'archive'
GROUP BY ALL
