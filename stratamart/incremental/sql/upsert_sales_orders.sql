-- uses: cleaned_sales_lines
SELECT *
FROM cleaned_sales_lines
WHERE sls_ord_num IS NOT NULL OR extract_date IS NULL
QUALIFY extract_date IS NOT DISTINCT FROM
    max(extract_date) OVER (PARTITION BY upper(rtrim(sls_ord_num, ' ')))
