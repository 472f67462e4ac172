-- uses: alert_rows
SELECT
    stream_start::DATE AS alert_date,
    count(*) AS stored_rows,
    count(DISTINCT (stream_start, cik)) AS alerts,
    count(*) - count(DISTINCT alert_rows) AS repeats,
    count(DISTINCT alert_rows) - alerts AS revisions,
    count(*) FILTER (
        stream_cik <> cik
        OR stream_count <= big_cnt
        OR stream_start <> time_bucket(INTERVAL 5 MINUTE, stream_start)
        OR stream_end <> stream_start + INTERVAL 5 MINUTE
        OR start_time <> strftime(stream_start, '%H:%M:%S')
        OR end_time <> strftime(stream_end, '%H:%M:%S')
    ) AS unsound_rows
FROM alert_rows
GROUP BY alert_date
