-- uses: wide_sales
SELECT country,
    (row_number() OVER (PARTITION BY country ORDER BY sales_amount DESC, product_key))::INT
        AS sales_rank,
    product_key, product_number, product_name, sales_amount
FROM (
    SELECT country, product_key, coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount
    FROM wide_sales
    GROUP BY ALL
)
JOIN dim_products USING (product_key)
QUALIFY sales_rank <= 10
