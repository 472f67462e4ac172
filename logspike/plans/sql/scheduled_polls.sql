-- uses: archive_requests
WITH visits AS (
    SELECT
        ip, cik, strftime(window_start, '%H:%M:%S') AS start_time,
        count(DISTINCT log_date) AS poll_days, max(log_date) AS last_date, count(*) AS requests
    FROM archive_requests
    GROUP BY ALL
), shares AS (
    SELECT *, requests / sum(requests) OVER (PARTITION BY cik, start_time) AS slot_share FROM visits
)
SELECT * FROM shares
WHERE ip <> '' AND 2 * poll_days > (SELECT count(DISTINCT log_date) FROM archive_requests)
