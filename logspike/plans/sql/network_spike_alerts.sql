-- uses: requests
WITH counts AS (
    SELECT
        source, window_start, regexp_replace(ip, '\.[^.]*$', '') AS network,
        count(*) AS cnt, count(DISTINCT cik) AS companies_read
    FROM requests
    WHERE event_time IS NOT NULL AND cik IS NOT NULL AND contains(ip, '.')
    GROUP BY ALL
)
SELECT
    window_start AS stream_start, network, cnt AS stream_count, companies_read,
    avg(cnt) FILTER (source = 'archive') OVER (PARTITION BY network, window_start::TIME) AS avg_cnt
FROM counts
QUALIFY source = 'topic' AND cnt > 4 * avg_cnt
