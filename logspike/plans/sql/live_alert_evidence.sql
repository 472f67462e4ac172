-- uses: topic_requests, spikes
SELECT id AS record_id, stream_start, s.cik, stream_count, event_time, ip, accession
FROM spikes s JOIN topic_requests r ON r.window_start = s.stream_start AND r.cik = s.cik
WHERE closed
