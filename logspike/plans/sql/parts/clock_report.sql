-- uses: alert_rows
SELECT
    row_number() OVER (
        ORDER BY stream_count DESC, stream_cik, stream_start, ticker NULLS FIRST, name NULLS FIRST,
            start_time, avg_cnt, big_cnt
    )::INTEGER AS "position",
    ticker, name, stream_cik, stream_count, start_time, end_time, avg_cnt, big_cnt
FROM alert_rows JOIN companies USING (cik)
WHERE end_time = (SELECT max(end_time) FROM alert_rows)
QUALIFY "position" <= 50
