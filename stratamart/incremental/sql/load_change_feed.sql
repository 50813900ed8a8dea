-- uses: silver_customers, silver_products, silver_sales
-- uses: upsert_customers, merge_product_versions, upsert_sales_orders
WITH customer_states AS (
    SELECT false AS is_new, * EXCLUDE (dwh_create_date) FROM silver_customers
    UNION ALL SELECT true, * EXCLUDE (dwh_create_date, change_type) FROM upsert_customers
), product_states AS (
    SELECT false AS is_new, * EXCLUDE (dwh_create_date) FROM silver_products
    UNION ALL SELECT true, * FROM merge_product_versions
), order_states AS (
    SELECT false AS is_new, * EXCLUDE (dwh_create_date) FROM silver_sales
    UNION ALL SELECT true, * EXCLUDE (extract_date) FROM upsert_sales_orders
), counted AS (
    SELECT 'customer' AS entity, cst_id::VARCHAR AS key_value, * EXCLUDE (is_new),
        count_if(NOT is_new) AS was, count_if(is_new) AS now
    FROM customer_states GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'product' AS entity, upper(rtrim(prd_key, ' ')) AS key_value, * EXCLUDE (is_new),
        count_if(NOT is_new) AS was, count_if(is_new) AS now
    FROM product_states GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'order' AS entity, upper(rtrim(sls_ord_num, ' ')) AS key_value, * EXCLUDE (is_new),
        count_if(NOT is_new) AS was, count_if(is_new) AS now
    FROM order_states GROUP BY ALL
)
SELECT entity, key_value, sum(was)::BIGINT AS old_rows, sum(now)::BIGINT AS new_rows,
    sum(greatest(now - was, 0))::BIGINT AS added_rows,
    sum(greatest(was - now, 0))::BIGINT AS removed_rows
FROM counted
GROUP BY ALL
HAVING added_rows + removed_rows > 0
