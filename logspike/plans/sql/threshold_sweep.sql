-- uses: requests
WITH settings AS (
    SELECT window_seconds, unnest([2, 4, 8, 16]) AS factor
    FROM (SELECT unnest([60, 300, 900, 3600]) AS window_seconds)
), counts AS (
    SELECT
        source, window_seconds, cik, count(*) AS cnt,
        time_bucket(to_seconds(window_seconds), event_time) AS opens
    FROM (SELECT *, unnest([60, 300, 900, 3600]) AS window_seconds FROM requests)
    WHERE event_time IS NOT NULL AND cik IS NOT NULL
    GROUP BY ALL
), judged AS (
    SELECT
        *,
        avg(cnt) FILTER (source = 'archive') OVER (PARTITION BY window_seconds, cik, opens::TIME)
            AS usual
    FROM counts
    QUALIFY source = 'topic'
)
SELECT
    window_seconds, factor,
    count(cnt) AS windows,
    count(usual) AS matched,
    count(*) FILTER (cnt > factor * usual) AS alerts,
    count(DISTINCT cik) FILTER (cnt > factor * usual) AS alerted_companies
FROM settings LEFT JOIN judged USING (window_seconds)
GROUP BY window_seconds, factor
