SELECT upper(rtrim(sls_ord_num, ' ')) AS order_number,
    upper(rtrim(sls_prd_key, ' ')) AS product_number,
    count(*) AS line_count,
    count(DISTINCT [sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity,
        sls_price]) AS distinct_lines
FROM crm_sales_details
WHERE order_number IS NOT NULL AND product_number IS NOT NULL
GROUP BY ALL
HAVING line_count > 1
