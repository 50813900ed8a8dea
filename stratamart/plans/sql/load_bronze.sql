-- uses: judged_extract_lines
SELECT source_name AS table_name, count(line_no) - count(reason) AS loaded_rows,
    count(reason) AS rejected_rows,
    coalesce(sum(len(fields) - list_count(fields)) FILTER (reason IS NULL), 0)::BIGINT
        AS null_fields
FROM csv_layouts LEFT JOIN judged_extract_lines USING (source_name)
GROUP BY source_name
