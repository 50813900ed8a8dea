-- uses: sales_keys, silver_products
SELECT dimension_name, key_value, count(*) AS line_count,
    coalesce(sum(sls_sales), 0)::BIGINT AS sales_amount, max(sls_order_dt) AS last_order_date
FROM sales_keys
ANTI JOIN (
    SELECT 'product', upper(rtrim(prd_key, ' ')) FROM silver_products
    UNION SELECT 'customer', cst_id::VARCHAR FROM crm_cust_info
) known(dimension_name, key_value) USING (dimension_name, key_value)
GROUP BY ALL
