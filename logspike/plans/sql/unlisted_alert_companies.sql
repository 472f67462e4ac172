-- uses: distinct_alerts
SELECT
    cik, count(*) AS alerts, max(stream_count) AS peak_count,
    min(stream_start) AS first_start, max(stream_start) AS last_start
FROM distinct_alerts ANTI JOIN companies USING (cik)
GROUP BY cik
