-- uses: co_alerts
WITH RECURSIVE links AS (
    SELECT cik_a AS cik, cik_b AS other FROM co_alerts UNION ALL SELECT cik_b, cik_a FROM co_alerts
), reached AS (
    SELECT DISTINCT cik, cik AS origin FROM distinct_alerts
    UNION
    SELECT other, origin FROM reached JOIN links USING (cik) WHERE origin < other
)
SELECT cik, min(origin) AS group_cik, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY cik
