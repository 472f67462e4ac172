-- uses: rebuilt_baseline
SELECT * FROM rebuilt_baseline
