-- uses: all_sales_lines
SELECT sls_ord_num, sls_prd_key, sls_quantity, sls_sales AS raw_sales, sls_price AS raw_price,
    amount AS new_sales, price AS new_price,
    amount IS DISTINCT FROM sls_sales OR price IS DISTINCT FROM sls_price AS changed,
    coalesce(amount = sls_quantity * price, false) AS consistent
FROM all_sales_lines
WHERE extract_date IS NULL AND (changed OR NOT consistent)
