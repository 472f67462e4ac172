-- uses: archive_requests
SELECT lag(cik) OVER reader AS src, cik AS dst
FROM archive_requests
WHERE ip <> '' AND crawler = 0
WINDOW reader AS (PARTITION BY ip ORDER BY event_time, id)
QUALIFY src <> dst AND event_time <= lag(event_time) OVER reader + INTERVAL 30 MINUTE
