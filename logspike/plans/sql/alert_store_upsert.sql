-- uses: alert_rows
SELECT * FROM alert_rows
QUALIFY row_number() OVER (
    PARTITION BY stream_start, cik
    ORDER BY stream_count DESC, avg_cnt, big_cnt, stream_end, stream_cik, start_time, end_time
) = 1
