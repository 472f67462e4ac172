-- uses: requests
SELECT * FROM requests WHERE source = 'archive' AND event_time IS NOT NULL AND cik IS NOT NULL
