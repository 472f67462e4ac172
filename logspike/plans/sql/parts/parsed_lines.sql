-- uses: all_lines
SELECT * FROM all_lines WHERE source <> 'unsynced'
