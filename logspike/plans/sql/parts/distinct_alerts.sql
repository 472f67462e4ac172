-- uses: alert_rows
SELECT stream_start, cik, max(stream_count) AS stream_count FROM alert_rows GROUP BY ALL
