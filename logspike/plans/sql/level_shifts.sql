-- uses: archive_requests
WITH daily AS (
    SELECT log_date, cik, count(*) AS requests FROM archive_requests GROUP BY ALL
), series AS (
    SELECT cik, log_date, coalesce(requests, 0) AS cnt
    FROM (
        SELECT cik, unnest((SELECT list(DISTINCT log_date) FROM daily)) AS log_date
        FROM (SELECT DISTINCT cik FROM daily)
    )
    LEFT JOIN daily USING (cik, log_date)
), splits AS (
    -- A split leaves the squared deviation squares - fit / (k * (n - k)).
    SELECT
        cik, log_date,
        count(*) OVER company AS n,
        sum(cnt) OVER company AS total,
        sum(cnt * cnt) OVER company AS squares,
        count(*) OVER earlier AS k,
        sum(cnt) OVER earlier AS early,
        early * early * (n - k) + (total - early) * (total - early) * k AS fit
    FROM series
    WINDOW
        company AS (PARTITION BY cik),
        earlier AS (
            PARTITION BY cik ORDER BY log_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        )
    QUALIFY k >= 5 AND n - k >= 5
)
SELECT
    cik, log_date AS shift_date,
    early / k AS mean_before,
    (total - early) / (n - k) AS mean_after,
    coalesce(
        (fit * n - total * total * k * (n - k))
            / nullif((squares * n - total * total) * k * (n - k), 0),
        0
    ) AS explained
FROM splits s
WHERE NOT EXISTS (
    SELECT 1 FROM splits rival
    WHERE rival.cik = s.cik
        AND (rival.fit * s.k * (s.n - s.k), s.k) > (s.fit * rival.k * (s.n - rival.k), rival.k)
)
