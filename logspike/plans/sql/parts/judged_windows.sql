-- uses: topic_counts
SELECT w.*, b.avg_cnt, 4 * b.avg_cnt AS big_cnt
FROM topic_counts w LEFT JOIN stored_baseline b USING (start_time, end_time, cik)
