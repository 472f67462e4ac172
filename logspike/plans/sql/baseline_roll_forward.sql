-- uses: slotted_counts
SELECT
    start_time, end_time, cik,
    count(DISTINCT log_date) AS active_days,
    sum(cnt) / count(DISTINCT log_date) AS avg_cnt
FROM slotted_counts
WHERE (SELECT max(log_date) FROM slotted_counts) - log_date BETWEEN 1 AND 28
GROUP BY ALL
