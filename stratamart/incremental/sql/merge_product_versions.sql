-- uses: product_lines
SELECT prd_id, translate(v.prd_key[:5], '-', '_') AS cat_id, v.prd_key[7:] AS prd_key, prd_nm,
    coalesce(v.prd_cost, 0) AS prd_cost, coalesce(label, 'n/a') AS prd_line, prd_start_dt,
    lead(prd_start_dt) OVER history - 1 AS prd_end_dt
FROM (
    FROM crm_prd_info
    UNION ALL (SELECT * EXCLUDE (extract_date) FROM crm_prd_delta EXCEPT FROM crm_prd_info)
) v
LEFT JOIN product_lines ON code = upper(trim(v.prd_line, ' '))
WINDOW history AS (
    PARTITION BY upper(rtrim(v.prd_key, ' '))
    ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST, v.prd_key NULLS FIRST,
        prd_nm NULLS FIRST, v.prd_cost NULLS FIRST, v.prd_line NULLS FIRST
)
