-- uses: column_profile
SELECT table_name, column_name, replace(kinds[list_position(names, column_name)], 'text', 'string')
    AS data_type, row_count - null_count AS value_count
FROM column_profile JOIN csv_layouts ON source_name = table_name
