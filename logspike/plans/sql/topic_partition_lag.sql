-- uses: requests
WITH records AS (
    SELECT
        t.partition_id, t.key, t.value,
        date_trunc('hour', make_timestamp(epoch_us(t.arrived_at))) AS hour_start,
        floor((epoch_us(t.arrived_at) - epoch_us(r.event_time)) / 1000)::BIGINT AS lag_ms
    FROM log_topic t LEFT JOIN requests r ON r.source = 'topic' AND r.id = t.record_id
), keyed AS (
    SELECT *, count(key) OVER (PARTITION BY partition_id, hour_start, key) AS key_records
    FROM records
)
SELECT
    partition_id, hour_start,
    count(*) AS records,
    coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes,
    max(key_records) AS top_key_records,
    list(lag_ms ORDER BY lag_ms NULLS LAST)[(95 * count(lag_ms) + 99) // 100] AS p95_lag_ms,
    max(lag_ms) AS max_lag_ms
FROM keyed
GROUP BY partition_id, hour_start
