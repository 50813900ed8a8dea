-- uses: all_sales_lines, split_composite_key
SELECT extract_date, count(*) AS line_count, count(*) - count(order_day) AS undated_lines,
    count(*) FILTER (extract_date - order_day > 30) AS late_lines,
    count(*) FILTER (amount IS DISTINCT FROM sls_sales OR price IS DISTINCT FROM sls_price)
        AS repaired_lines,
    count(*) - count(cst_id) AS unknown_customer_lines,
    count(*) - count(number) AS unknown_product_lines
FROM all_sales_lines
LEFT JOIN (SELECT DISTINCT cst_id FROM crm_cust_info) ON cst_id = sls_cust_id
LEFT JOIN (SELECT DISTINCT upper(rtrim(prd_key, ' ')) AS number FROM split_composite_key)
    ON number = upper(rtrim(sls_prd_key, ' '))
WHERE extract_date IS NOT NULL
GROUP BY extract_date
