-- uses: archive_requests
WITH minutes AS (
    SELECT
        ip, log_date, count(*) AS cnt, count(DISTINCT cik) AS companies_read,
        count(*) FILTER (crawler = 1) > 0 AS says_so
    FROM archive_requests
    WHERE ip <> ''
    GROUP BY ip, log_date, date_trunc('minute', event_time)
)
SELECT
    ip, log_date, sum(cnt)::BIGINT AS requests, max(cnt) AS peak_minute_requests,
    max(companies_read) AS peak_minute_companies, bool_or(says_so) AS declared
FROM minutes
GROUP BY ip, log_date
HAVING sum(cnt) > 500 OR max(cnt) > 25 OR max(companies_read) > 3
