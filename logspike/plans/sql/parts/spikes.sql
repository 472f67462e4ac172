-- uses: judged_windows
SELECT * FROM judged_windows WHERE stream_count > big_cnt
