-- uses: alert_rows, clean_companies
WITH dated AS (
    SELECT *, date_trunc('month', stream_start)::DATE AS alert_month FROM alert_rows
), months AS (
    SELECT
        alert_month AS month_start,
        row_number() OVER (ORDER BY alert_month) AS delivery,
        max(max(end_time)) OVER (ORDER BY alert_month) AS latest
    FROM dated
    GROUP BY alert_month
), lists AS (
    SELECT 2 AS list, cik, ticker, name FROM companies
    UNION ALL
    SELECT 3, cik, ticker, name FROM clean_companies
), reports AS (
    SELECT
        month_start,
        row_number() OVER (
            PARTITION BY month_start
            ORDER BY stream_count DESC, stream_cik, stream_start, ticker NULLS FIRST,
                name NULLS FIRST, start_time, avg_cnt, big_cnt
        )::INTEGER AS "position",
        ticker, stream_cik, stream_count, avg_cnt
    FROM months
    JOIN dated ON end_time = latest AND alert_month <= month_start
    JOIN lists ON lists.cik = dated.cik AND list = least(delivery, 3)
    QUALIFY "position" <= 50
)
SELECT
    month_start, "position", ticker, stream_cik,
    'stream_count' AS series, stream_count::DOUBLE AS value
FROM reports
UNION ALL
SELECT month_start, "position", ticker, stream_cik, 'avg_cnt', avg_cnt FROM reports
