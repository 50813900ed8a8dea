-- uses: wide_sales
SELECT customer_key, c.customer_id, c.country, count(DISTINCT order_id) AS orders,
    count(DISTINCT product_key) AS products, coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount,
    min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM dim_customers c LEFT JOIN wide_sales USING (customer_key)
GROUP BY ALL
