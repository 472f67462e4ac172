-- uses: spikes
WITH RECURSIVE raised AS MATERIALIZED (
    SELECT stream_start, cik, stream_count FROM spikes WHERE closed
), notified AS (
    SELECT cik, min(stream_start) AS sent_at FROM raised GROUP BY cik
    UNION ALL
    SELECT cik, min(stream_start)
    FROM notified JOIN raised USING (cik)
    WHERE stream_start >= sent_at + INTERVAL 30 MINUTE
    GROUP BY cik
)
SELECT raised.* FROM raised JOIN notified ON raised.cik = notified.cik AND stream_start = sent_at
