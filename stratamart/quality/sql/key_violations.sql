-- uses: raw_values
SELECT table_name, min(raw_value) AS key_value, count(*) AS count_id
FROM raw_values
WHERE column_name IN ('cst_id', 'prd_id') OR (table_name = 'erp_cust_az12' AND column_name = 'cid')
GROUP BY table_name, upper(rtrim(raw_value, ' '))
HAVING count_id > 1 OR key_value IS NULL
