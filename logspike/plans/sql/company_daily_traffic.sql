-- uses: archive_requests
SELECT
    log_date, cik,
    count(*) AS requests,
    count(DISTINCT nullif(ip, '')) AS clients,
    count(DISTINCT nullif(accession, '')) AS filings,
    coalesce(sum(size) FILTER (size > 0), 0)::BIGINT AS bytes_sent,
    count(*) FILTER (code >= 400) AS failed_requests,
    count(*) FILTER (crawler = 1) AS crawler_requests,
    count(*) FILTER (idx = 1) AS index_requests,
    max(in_window) AS peak_window_cnt
FROM (SELECT *, count(*) OVER (PARTITION BY window_start, cik) AS in_window FROM archive_requests)
GROUP BY log_date, cik
