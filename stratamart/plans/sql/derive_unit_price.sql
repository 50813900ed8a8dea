-- uses: all_sales_lines
SELECT COLUMNS('^sls_'), price AS new_price FROM all_sales_lines WHERE extract_date IS NULL
