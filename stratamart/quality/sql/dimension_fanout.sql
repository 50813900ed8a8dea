-- uses: sales_keys, dim_products, dim_customers
WITH repeated AS (
    SELECT dimension_name, key_value, count(*) AS dimension_rows
    FROM (
        SELECT 'product', upper(rtrim(product_number, ' ')) FROM dim_products
        UNION ALL SELECT 'customer', customer_id::VARCHAR FROM dim_customers
    ) natural_keys(dimension_name, key_value)
    WHERE key_value IS NOT NULL
    GROUP BY ALL
    HAVING dimension_rows > 1
)
SELECT dimension_name, key_value, dimension_rows, count(s.key_value) AS line_count,
    line_count * (dimension_rows - 1) AS extra_rows,
    (coalesce(sum(sls_sales), 0) * (dimension_rows - 1))::BIGINT AS extra_amount
FROM repeated LEFT JOIN sales_keys s USING (dimension_name, key_value)
GROUP BY dimension_name, key_value, dimension_rows
