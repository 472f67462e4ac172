-- uses: newest_report
SELECT * FROM newest_report
