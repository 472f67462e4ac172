-- uses: alert_rows
SELECT stream_start::DATE AS alert_date, ticker, name, a.*
FROM alert_rows a JOIN companies c ON a.cik = c.cik
