-- uses: wide_sales
SELECT order_number, product_number, customer_id, product_key, customer_key FROM wide_sales
