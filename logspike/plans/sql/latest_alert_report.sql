-- uses: clock_report
SELECT * FROM clock_report
