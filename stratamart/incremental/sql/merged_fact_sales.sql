-- uses: upsert_customers as silver_customers, merged_silver_products as silver_products
-- uses: upsert_sales_orders as silver_sales, fact_sales
SELECT * FROM fact_sales
