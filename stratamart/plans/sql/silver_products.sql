-- uses: close_validity, product_lines
SELECT prd_id, translate(v.prd_key[:5], '-', '_') AS cat_id, v.prd_key[7:] AS prd_key, prd_nm,
    coalesce(prd_cost, 0) AS prd_cost, coalesce(label, 'n/a') AS prd_line, prd_start_dt, prd_end_dt,
    TIMESTAMP '2025-01-01' AS dwh_create_date
FROM close_validity v
LEFT JOIN product_lines ON code = upper(trim(v.prd_line, ' '))
