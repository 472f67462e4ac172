-- uses: parsed_lines
SELECT * FROM parsed_lines WHERE ip <> 'ip'
