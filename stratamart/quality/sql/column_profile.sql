-- uses: raw_values, csv_layouts
SELECT c.table_name, c.column_name, count(v.column_name) AS row_count,
    row_count - count(raw_value) AS null_count, count(DISTINCT raw_value) AS distinct_count,
    if(kind = 'text', count(*) FILTER (trim(raw_value, ' ') = ''), NULL) AS blank_count,
    if(kind = 'text', count(*) FILTER (length(raw_value) > 50), NULL) AS overlong_count,
    if(kind = 'text', max(length(raw_value)), NULL)::INT AS max_length
FROM (SELECT source_name, unnest(names), unnest(kinds) FROM csv_layouts)
    c(table_name, column_name, kind)
LEFT JOIN raw_values v ON (v.table_name, v.column_name) = (c.table_name, c.column_name)
GROUP BY c.table_name, c.column_name, kind
