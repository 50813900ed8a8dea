-- uses: csv_layouts
WITH data_lines AS (
    SELECT *, [nullif(field, '') FOR field IN string_split(line_text, ',')] AS fields
    FROM extract_lines JOIN csv_layouts USING (source_name)
    WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
), checked AS (
    SELECT *, list_position(list_transform(fields, lambda field, i: field IS NULL OR CASE kinds[i]
        WHEN 'int' THEN field SIMILAR TO '[+-]?[0-9]+' AND try_cast(field AS INT) IS NOT NULL
        WHEN 'bigint' THEN field SIMILAR TO '[+-]?[0-9]+' AND try_cast(field AS BIGINT) IS NOT NULL
        WHEN 'date' THEN len(field) = 10
            AND try_cast(field AS DATE)::VARCHAR IS NOT DISTINCT FROM field
        ELSE true END), false) AS first_bad
    FROM data_lines
)
SELECT file_id, line_no, source_name, line_text, fields,
    CASE WHEN len(fields) <> len(names) THEN 'field_count'
        WHEN kinds[first_bad] = 'date' THEN 'bad_date'
        WHEN first_bad IS NOT NULL THEN 'bad_integer' END AS reason,
    if(len(fields) = len(names), names[first_bad], NULL) AS bad_column
FROM checked
