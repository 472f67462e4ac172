-- uses: slotted_counts
SELECT window_start, window_end, cik, cnt FROM slotted_counts WHERE source = 'archive'
