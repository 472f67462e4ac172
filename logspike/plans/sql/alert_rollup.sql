-- uses: distinct_alerts
SELECT
    ['month_company', 'month', 'company', 'all'][grouping(month_start, cik) + 1] AS level,
    month_start, cik,
    count(*) AS alerts,
    count(DISTINCT stream_start::DATE) AS alert_days,
    sum(stream_count)::BIGINT AS requests,
    max(stream_count) AS peak_count
FROM (SELECT *, date_trunc('month', stream_start)::DATE AS month_start FROM distinct_alerts)
GROUP BY CUBE (month_start, cik)
HAVING count(*) > 0
