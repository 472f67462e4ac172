-- uses: distinct_alerts
WITH daily AS (
    SELECT
        stream_start::DATE AS alert_date, cik, count(*) AS alerts, max(stream_count) AS peak_count
    FROM distinct_alerts
    GROUP BY ALL
), listed AS (
    SELECT cik, min(nullif(ticker, '')) AS ticker FROM companies GROUP BY cik
)
SELECT
    alert_date,
    row_number() OVER (PARTITION BY alert_date ORDER BY alerts DESC, peak_count DESC, cik)::INTEGER
        AS "position",
    cik, ticker, alerts, peak_count
FROM daily JOIN listed USING (cik)
QUALIFY "position" <= 50
