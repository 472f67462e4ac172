-- uses: topic_counts, archive_counts
SELECT
    stream_start, cik,
    CASE WHEN isodow(stream_start) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_type,
    stream_count, avg(cnt) AS avg_cnt
FROM topic_counts JOIN archive_counts USING (cik, start_time)
WHERE (isodow(stream_start) >= 6) = (isodow(window_start) >= 6)
GROUP BY stream_start, cik, stream_count
HAVING stream_count * count(*) > 4 * sum(cnt)
