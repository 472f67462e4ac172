-- uses: topic_counts, archive_counts, rebuilt_baseline
WITH alive AS (
    SELECT DISTINCT stream_start, start_time FROM topic_counts WHERE closed
), regulars AS (
    SELECT * FROM rebuilt_baseline
    WHERE cik IS NOT NULL
        AND 2 * active_days > (SELECT count(DISTINCT log_date) FROM archive_counts)
)
SELECT stream_start, cik, coalesce(seen.stream_count, 0) AS stream_count, active_days, avg_cnt
FROM alive JOIN regulars USING (start_time) LEFT JOIN topic_counts seen USING (stream_start, cik)
WHERE coalesce(seen.stream_count, 0) < avg_cnt / 4
