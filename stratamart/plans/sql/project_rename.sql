-- uses: silver_sales
SELECT * EXCLUDE (dwh_create_date)
FROM silver_sales named(
    order_number, product_number, customer_id, order_date, shipping_date, due_date, sales_amount,
    quantity, price
)
