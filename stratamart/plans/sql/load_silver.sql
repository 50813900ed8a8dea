-- uses: silver_customers, silver_products, silver_sales, silver_locations, silver_demographics
-- uses: silver_categories
WITH loaded(table_name, bronze_rows, silver_rows, filled, load_time) AS (
    SELECT 'crm_cust_info', (SELECT count(*) FROM crm_cust_info),
        count(*), [UNPACK(count(COLUMNS(*)))], max(dwh_create_date) FROM silver_customers
    UNION ALL
    SELECT 'crm_prd_info', (SELECT count(*) FROM crm_prd_info),
        count(*), [UNPACK(count(COLUMNS(*)))], max(dwh_create_date) FROM silver_products
    UNION ALL
    SELECT 'crm_sales_details', (SELECT count(*) FROM crm_sales_details),
        count(*), [UNPACK(count(COLUMNS(*)))], max(dwh_create_date) FROM silver_sales
    UNION ALL
    SELECT 'erp_loc_a101', (SELECT count(*) FROM erp_loc_a101),
        count(*), [UNPACK(count(COLUMNS(*)))], max(dwh_create_date) FROM silver_locations
    UNION ALL
    SELECT 'erp_cust_az12', (SELECT count(*) FROM erp_cust_az12),
        count(*), [UNPACK(count(COLUMNS(*)))], max(dwh_create_date) FROM silver_demographics
    UNION ALL
    SELECT 'erp_px_cat_g1v2', (SELECT count(*) FROM erp_px_cat_g1v2),
        count(*), [UNPACK(count(COLUMNS(*)))], max(dwh_create_date) FROM silver_categories
)
SELECT table_name, bronze_rows, silver_rows,
    (silver_rows * len(filled) - list_sum(filled))::BIGINT AS null_fields, load_time
FROM loaded
