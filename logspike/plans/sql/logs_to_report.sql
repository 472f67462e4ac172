-- uses: rebuilt_spikes
SELECT
    row_number() OVER (
        ORDER BY stream_count DESC, cik, stream_start, ticker NULLS FIRST, name NULLS FIRST
    )::INTEGER AS "position",
    ticker, name, cik AS stream_cik, stream_count, start_time, end_time, avg_cnt, big_cnt
FROM rebuilt_spikes JOIN companies USING (cik)
WHERE closed AND end_time = (SELECT max(end_time) FROM rebuilt_spikes WHERE closed)
QUALIFY "position" <= 50
