-- uses: topic_counts, archive_counts
SELECT
    stream_start, cik, stream_count, median(cnt) AS median_cnt, avg(cnt) AS avg_cnt,
    stream_count * count(*) <= 4 * sum(cnt) AS masked
FROM topic_counts JOIN archive_counts USING (cik, start_time)
GROUP BY stream_start, cik, stream_count
HAVING stream_count > 4 * median_cnt
