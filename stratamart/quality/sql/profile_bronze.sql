-- uses: column_profile, key_violations, untrimmed_values, distinct_values, nonpositive_values
-- uses: prefixed_values, future_dates
WITH found(check_name, table_name, column_name) AS (
    SELECT 'key_violations', table_name, NULL FROM key_violations
    UNION ALL SELECT 'untrimmed_values', table_name, column_name FROM untrimmed_values
    UNION ALL SELECT 'distinct_values', table_name, column_name FROM distinct_values
    UNION ALL SELECT 'nonpositive_values', 'crm_prd_info', NULL FROM nonpositive_values
    UNION ALL SELECT 'prefixed_values', 'erp_cust_az12', NULL FROM prefixed_values
    UNION ALL SELECT 'future_dates', 'erp_cust_az12', NULL FROM future_dates
), checks(check_name, checked) AS (VALUES
    ('key_violations', ['cst_id', 'prd_id', 'cid']),
    ('untrimmed_values', ['cst_firstname', 'prd_nm']),
    ('distinct_values', ['cst_marital_status', 'cst_gndr', 'prd_line', 'gen']),
    ('nonpositive_values', ['prd_cost']),
    ('prefixed_values', ['cid']),
    ('future_dates', ['bdate'])
)
SELECT c.check_name, p.table_name, p.column_name, count(f.check_name) AS findings,
    row_count AS table_rows
FROM checks c
JOIN column_profile p ON list_contains(checked, p.column_name) AND p.table_name <> 'erp_loc_a101'
LEFT JOIN found f ON f.check_name = c.check_name AND f.table_name = p.table_name
    AND coalesce(f.column_name, p.column_name) = p.column_name
GROUP BY ALL
