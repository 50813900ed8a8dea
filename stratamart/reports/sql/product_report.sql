-- uses: wide_sales
WITH sold AS (
    SELECT product_key, p.product_number, p.category, count(DISTINCT customer_key) AS customers,
        coalesce(sum(quantity), 0)::BIGINT AS quantity,
        coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount
    FROM dim_products p LEFT JOIN wide_sales USING (product_key)
    GROUP BY ALL
)
SELECT *, row_number() OVER best_first AS sales_rank,
    sum(sales_amount) OVER best_first / nullif(sum(sales_amount) OVER (), 0) AS running_share
FROM sold
WINDOW best_first AS (ORDER BY sales_amount DESC, product_key)
