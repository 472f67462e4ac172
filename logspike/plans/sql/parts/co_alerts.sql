-- uses: distinct_alerts
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY cik) AS alerts FROM distinct_alerts)
SELECT
    a.cik AS cik_a, b.cik AS cik_b,
    count(*) AS shared_windows, count(DISTINCT a.stream_start::DATE) AS shared_days,
    a.alerts AS alerts_a, b.alerts AS alerts_b,
    count(*) / (a.alerts + b.alerts - count(*)) AS overlap
FROM sized a JOIN sized b ON a.stream_start = b.stream_start AND a.cik < b.cik
GROUP BY a.cik, b.cik, a.alerts, b.alerts
HAVING shared_days >= 3 AND 20 * count(*) >= a.alerts + b.alerts - count(*)
