-- uses: csv_typed_load as crm_cust_info, loaded_products as crm_prd_info
-- uses: stream_bronze_load as crm_sales_details, loaded_demographics as erp_cust_az12
-- uses: loaded_locations as erp_loc_a101, loaded_categories as erp_px_cat_g1v2
-- uses: wide_sales
SELECT order_number, product_key, customer_key, order_date, shipping_date, due_date, sales_amount,
    quantity, price, c.customer_id, c.country, p.product_number, p.category
FROM wide_sales
LEFT JOIN dim_customers c USING (customer_key)
LEFT JOIN dim_products p USING (product_key)
