-- uses: all_sales_lines
SELECT COLUMNS('^sls_'), amount AS new_sales FROM all_sales_lines WHERE extract_date IS NULL
