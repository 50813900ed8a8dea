-- uses: silver_sales, dim_products, dim_customers
SELECT s.*, p.* EXCLUDE (product_number), c.* EXCLUDE (customer_id),
    upper(rtrim(order_number, ' ')) AS order_id,
    date_trunc('month', order_date)::DATE AS order_month
FROM silver_sales s(
    order_number, product_number, customer_id, order_date, shipping_date, due_date, sales_amount,
    quantity, price
)
LEFT JOIN dim_products p
    ON upper(rtrim(p.product_number, ' ')) = upper(rtrim(s.product_number, ' '))
LEFT JOIN dim_customers c ON c.customer_id = s.customer_id
