-- uses: wide_sales
SELECT order_month, count(*) AS fact_rows, coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount,
    count(DISTINCT customer_id) FILTER (customer_key IS NOT NULL) AS customers,
    count(DISTINCT product_id) AS products
FROM wide_sales
GROUP BY order_month
