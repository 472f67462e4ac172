-- uses: requests
WITH filed AS (
    SELECT accession, cik, cik IS NOT NULL AND length(raw_cik) <= 9 AS named
    FROM requests
    WHERE source = 'archive' AND accession <> ''
), owners AS (
    SELECT accession, cik
    FROM filed
    WHERE named
    GROUP BY accession, cik
    QUALIFY row_number() OVER (PARTITION BY accession ORDER BY count(*) DESC, cik) = 1
)
SELECT o.cik, f.cik AS counted_as, count(DISTINCT accession) AS filings, count(*) AS requests
FROM filed f JOIN owners o USING (accession)
WHERE NOT named AND f.cik IS DISTINCT FROM o.cik
GROUP BY o.cik, f.cik
