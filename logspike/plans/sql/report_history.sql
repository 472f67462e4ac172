-- uses: distinct_alerts
WITH listed AS (
    SELECT
        cik,
        coalesce(list_sort(list(DISTINCT ticker) FILTER (ticker <> '')), []) AS tickers,
        min(name) AS name
    FROM companies
    GROUP BY cik
)
SELECT
    stream_start,
    row_number() OVER (PARTITION BY stream_start ORDER BY stream_count DESC, cik)::INTEGER
        AS "position",
    cik, stream_count, tickers, name
FROM distinct_alerts JOIN listed USING (cik)
QUALIFY "position" <= 50
