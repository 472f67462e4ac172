-- uses: peers
SELECT * FROM peers
