-- uses: raw_values
SELECT table_name, column_name, min(raw_value) AS code_value
FROM raw_values
WHERE column_name IN ('cst_marital_status', 'cst_gndr', 'prd_line', 'gen')
GROUP BY table_name, column_name, upper(rtrim(raw_value, ' '))
