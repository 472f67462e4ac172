-- uses: arrivals
WITH tallies AS (
    SELECT
        partition_id, window_start, count(*) AS cnt,
        count(*) FILTER (window_start + INTERVAL 330 SECOND <= horizon) AS late
    FROM arrivals
    GROUP BY partition_id, window_start
), stalled AS (
    SELECT
        *,
        epoch(window_start) / 300
            - row_number() OVER (PARTITION BY partition_id ORDER BY window_start) AS run
    FROM tallies t
    WHERE 2 * late > cnt AND (
        SELECT 2 * sum(o.late) < sum(o.cnt)
        FROM tallies o
        WHERE o.window_start = t.window_start AND o.partition_id <> t.partition_id
    )
)
SELECT
    partition_id, min(window_start) AS stall_start,
    max(window_start) + INTERVAL 5 MINUTE AS stall_end,
    count(*) AS windows, sum(cnt)::BIGINT AS requests, sum(late)::BIGINT AS late_requests
FROM stalled
GROUP BY partition_id, run
HAVING sum(late) > 1
