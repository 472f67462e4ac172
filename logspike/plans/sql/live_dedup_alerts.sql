-- uses: topic_requests, spikes
SELECT stream_start, s.cik, count(DISTINCT value) AS stream_count, avg_cnt
FROM spikes s JOIN topic_requests r ON r.window_start = s.stream_start AND r.cik = s.cik
WHERE closed
GROUP BY stream_start, s.cik, avg_cnt
HAVING count(DISTINCT value) > 4 * avg_cnt
