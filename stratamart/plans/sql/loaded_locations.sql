-- uses: judged_extract_lines
SELECT fields[1] AS cid, fields[2] AS cntry
FROM judged_extract_lines
WHERE source_name = 'erp_loc_a101' AND reason IS NULL
