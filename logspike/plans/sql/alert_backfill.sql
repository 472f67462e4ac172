-- uses: rebuilt_spikes
SELECT
    stream_start, stream_end, cik AS stream_cik, stream_count,
    start_time, end_time, cik, avg_cnt, big_cnt
FROM rebuilt_spikes
