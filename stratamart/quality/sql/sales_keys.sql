-- uses: silver_sales
SELECT unnest(['product', 'customer']) AS dimension_name,
    unnest([upper(rtrim(sls_prd_key, ' ')), sls_cust_id::VARCHAR]) AS key_value, sls_sales,
    sls_order_dt
FROM silver_sales
