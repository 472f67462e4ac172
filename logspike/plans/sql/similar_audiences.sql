-- uses: archive_requests
WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY cik) AS clients
    FROM (SELECT DISTINCT cik, ip FROM archive_requests WHERE ip <> '' AND crawler = 0)
    QUALIFY clients >= 5
)
SELECT
    a.cik AS cik_a, b.cik AS cik_b, a.clients AS clients_a, b.clients AS clients_b,
    count(*) / (a.clients + b.clients - count(*)) AS similarity
FROM audiences a JOIN audiences b ON a.ip = b.ip AND a.cik < b.cik
GROUP BY a.cik, b.cik, a.clients, b.clients
HAVING 10 * count(*) >= 3 * (a.clients + b.clients - count(*))
