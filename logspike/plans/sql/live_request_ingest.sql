-- uses: requests
SELECT
    id AS record_id, ip, "date", "time", event_time, accession, extention,
    code, size, idx, norefer, noagent, find, crawler, cik
FROM requests
WHERE source = 'topic'
