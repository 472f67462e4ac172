-- uses: reader_moves
SELECT
    cik,
    row_number() OVER (PARTITION BY cik ORDER BY count(*) DESC, peer_cik)::INTEGER AS "position",
    peer_cik, count(*) AS moves
FROM (
    SELECT src AS cik, dst AS peer_cik FROM reader_moves
    UNION ALL
    SELECT dst, src FROM reader_moves
)
GROUP BY cik, peer_cik
QUALIFY "position" <= 5
