-- uses: topic_counts, archive_counts
WITH every_day AS (
    SELECT *, unnest((SELECT list(DISTINCT log_date) FROM archive_counts)) AS log_date
    FROM topic_counts
)
SELECT
    stream_start, cik, stream_count,
    avg(coalesce(cnt, 0)) AS mean_cnt,
    stddev_pop(coalesce(cnt, 0)) AS std_cnt,
    (stream_count - mean_cnt) / greatest(std_cnt, 1) AS score
FROM every_day LEFT JOIN archive_counts USING (cik, start_time, log_date)
GROUP BY stream_start, cik, stream_count
HAVING score - 4 > 1e-9
