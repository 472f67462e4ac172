-- uses: clock_report
SELECT "position", ticker, 'stream_count' AS series, stream_count::DOUBLE AS value FROM clock_report
UNION ALL
SELECT "position", ticker, 'avg_cnt', avg_cnt FROM clock_report
