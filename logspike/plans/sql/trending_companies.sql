-- uses: archive_requests
WITH daily AS (
    SELECT log_date, cik, count(*) AS requests FROM archive_requests GROUP BY ALL
), compared AS (
    SELECT
        d.log_date, d.cik, d.requests,
        coalesce(sum(p.requests), 0)::BIGINT AS prior_requests,
        (7 * d.requests - prior_requests) / 7 AS gain
    FROM daily d LEFT JOIN daily p ON p.cik = d.cik AND d.log_date - p.log_date BETWEEN 1 AND 7
    GROUP BY d.log_date, d.cik, d.requests
)
SELECT
    log_date,
    row_number() OVER (PARTITION BY log_date ORDER BY gain DESC, cik)::INTEGER AS "position",
    cik, requests, prior_requests, gain
FROM compared
WHERE gain > 0 AND log_date - (SELECT min(log_date) FROM daily) >= 7
QUALIFY "position" <= 50
