-- uses: wide_sales
WITH per_month AS (
    SELECT order_month, count(DISTINCT order_id) AS orders,
        count(DISTINCT customer_key) AS customers,
        coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount
    FROM wide_sales
    WHERE order_date IS NOT NULL
    GROUP BY order_month
)
SELECT m.*, (sum(m.sales_amount) OVER (ORDER BY m.order_month))::BIGINT AS running_amount,
    earlier.sales_amount AS prior_year_amount
FROM per_month m
LEFT JOIN per_month earlier ON earlier.order_month = m.order_month - INTERVAL 1 YEAR
