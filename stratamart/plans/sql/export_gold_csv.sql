-- uses: fact_sales
SELECT f.*, first_name, last_name, birthdate, product_name, category
FROM fact_sales f
LEFT JOIN dim_customers USING (customer_key)
LEFT JOIN dim_products USING (product_key)
