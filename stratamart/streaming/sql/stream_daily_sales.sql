-- uses: silver_sales, dim_products
SELECT sls_order_dt AS order_date, category, count(*) AS line_count,
    coalesce(sum(sls_quantity), 0)::BIGINT AS quantity,
    coalesce(sum(sls_sales), 0)::BIGINT AS sales_amount
FROM silver_sales
LEFT JOIN dim_products ON upper(rtrim(product_number, ' ')) = upper(rtrim(sls_prd_key, ' '))
GROUP BY ALL
