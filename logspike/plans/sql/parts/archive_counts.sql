-- uses: slotted_counts
SELECT * FROM slotted_counts WHERE source = 'archive' AND cik IS NOT NULL
