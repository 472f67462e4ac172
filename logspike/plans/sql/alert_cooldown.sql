-- uses: distinct_alerts
WITH RECURSIVE notified AS (
    SELECT cik, min(stream_start) AS sent_at FROM distinct_alerts GROUP BY cik
    UNION ALL
    SELECT cik, min(stream_start)
    FROM notified JOIN distinct_alerts USING (cik)
    WHERE stream_start >= sent_at + INTERVAL 30 MINUTE
    GROUP BY cik
)
SELECT
    cik, sent_at AS stream_start,
    arg_min(a.stream_count, a.stream_start) AS stream_count,
    count(*) - 1 AS suppressed
FROM notified JOIN distinct_alerts a USING (cik)
WHERE a.stream_start >= sent_at AND a.stream_start < sent_at + INTERVAL 30 MINUTE
GROUP BY cik, sent_at
