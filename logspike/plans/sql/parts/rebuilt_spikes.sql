-- uses: topic_counts, rebuilt_baseline
SELECT w.*, b.avg_cnt, 4 * b.avg_cnt AS big_cnt
FROM topic_counts w JOIN rebuilt_baseline b USING (start_time, end_time, cik)
WHERE stream_count > 4 * b.avg_cnt
