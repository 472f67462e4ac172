-- uses: all_lines
WITH dated AS (
    SELECT *, event_time > arrived_at + INTERVAL 30 SECOND AS future
    FROM all_lines
    WHERE source = 'unsynced' AND ip <> 'ip' AND event_time IS NOT NULL
), delivered AS (
    SELECT
        *,
        window_start + INTERVAL 330 SECOND AS closes_at,
        max(event_time) OVER () AS newest,
        max(event_time) OVER (
            ORDER BY arrived_at::DATE RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
        ) AS newest_before
    FROM dated
    WHERE NOT future AND cik IS NOT NULL
), counts AS (
    SELECT
        window_start, cik, count(*) AS cnt,
        strftime(window_start, '%H:%M:%S') AS start_time,
        strftime(window_start + INTERVAL 5 MINUTE, '%H:%M:%S') AS end_time
    FROM delivered
    WHERE closes_at <= newest AND (newest_before IS NULL OR closes_at > newest_before)
    GROUP BY window_start, cik
)
SELECT
    'future' AS kind, id AS record_id, arrived_at, event_time, NULL::TIMESTAMP AS stream_start,
    cik, NULL::BIGINT AS stream_count
FROM dated
WHERE future
UNION ALL
SELECT 'alert', NULL, NULL, NULL, window_start, cik, cnt
FROM counts JOIN stored_baseline USING (start_time, end_time, cik)
WHERE cnt > 4 * avg_cnt
