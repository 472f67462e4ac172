-- uses: newest_report, peers
WITH RECURSIVE links AS MATERIALIZED (
    SELECT cik, peer_cik FROM peers
), reached (cik, hops, source_cik) USING KEY (cik) AS (
    SELECT DISTINCT stream_cik, 0, stream_cik FROM newest_report
    UNION ALL
    SELECT peer_cik, min(hops) + 1, min(source_cik)
    FROM reached JOIN links USING (cik)
    WHERE peer_cik NOT IN (SELECT cik FROM recurring.reached)
    GROUP BY peer_cik
)
SELECT * FROM reached
