-- uses: raw_values
SELECT column_name, upper(rtrim(raw_value, ' ')) AS key_value, count(*) AS line_count
FROM raw_values
WHERE column_name IN ('sls_cust_id', 'sls_prd_key') AND raw_value IS NOT NULL
GROUP BY ALL
