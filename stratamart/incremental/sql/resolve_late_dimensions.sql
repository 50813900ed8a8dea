-- uses: silver_sales
WITH customers AS (
    SELECT cst_id, if(count(extract_date) < count(*), 'known', 'resolved') AS state,
        if(state = 'resolved', min(extract_date), NULL) AS arrival
    FROM (FROM crm_cust_info UNION ALL BY NAME FROM crm_cust_delta)
    GROUP BY cst_id
), products AS (
    SELECT upper(rtrim(prd_key[7:], ' ')) AS number,
        if(count(extract_date) < count(*), 'known', 'resolved') AS state,
        if(state = 'resolved', min(extract_date), NULL) AS arrival
    FROM (FROM crm_prd_info UNION ALL BY NAME FROM crm_prd_delta)
    GROUP BY number
)
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_sales,
    coalesce(c.state, 'missing') AS customer_state, coalesce(p.state, 'missing') AS product_state,
    if(c.state IS NULL OR p.state IS NULL, NULL, greatest(c.arrival, p.arrival)) AS resolved_on
FROM silver_sales
LEFT JOIN customers c ON cst_id = sls_cust_id
LEFT JOIN products p ON number = upper(rtrim(sls_prd_key, ' '))
WHERE customer_state <> 'known' OR product_state <> 'known'
