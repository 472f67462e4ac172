-- uses: clean_companies
SELECT * FROM clean_companies
