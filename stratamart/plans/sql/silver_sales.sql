-- uses: cleaned_sales_lines
SELECT * EXCLUDE (extract_date), TIMESTAMP '2025-01-01' AS dwh_create_date
FROM cleaned_sales_lines
WHERE extract_date IS NULL
