-- uses: rebuilt_baseline
SELECT start_time, end_time, cik, avg_cnt FROM rebuilt_baseline
