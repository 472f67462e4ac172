-- uses: co_alerts
SELECT * FROM co_alerts
