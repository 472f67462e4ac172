WITH tidied AS (
    SELECT
        cik,
        translate(
            nullif(trim(ticker, ' '), ''),
            'abcdefghijklmnopqrstuvwxyz',
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
        ) AS ticker,
        nullif(trim(name, ' '), '') AS name
    FROM companies
)
SELECT
    cik, ticker, min(name) AS name, count(*) AS source_rows,
    count(*) OVER (PARTITION BY ticker) > 1 AS shared
FROM tidied
WHERE cik IS NOT NULL AND ticker IS NOT NULL
GROUP BY cik, ticker
