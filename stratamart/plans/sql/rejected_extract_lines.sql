-- uses: judged_extract_lines
SELECT * EXCLUDE (fields) FROM judged_extract_lines WHERE reason IS NOT NULL
