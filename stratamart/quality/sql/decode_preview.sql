-- uses: raw_values, product_lines, erp_genders
WITH code_labels(column_name, code, label) AS (
    VALUES ('cst_marital_status', 'S', 'Single'), ('cst_marital_status', 'M', 'Married'),
        ('cst_gndr', 'F', 'Female'), ('cst_gndr', 'M', 'Male')
    UNION ALL SELECT 'prd_line', * FROM product_lines
    UNION ALL SELECT 'gen', * FROM erp_genders
)
SELECT v.column_name, raw_value, coalesce(l.label, 'n/a') AS label, count(*) AS row_count
FROM raw_values v
LEFT JOIN code_labels l ON l.column_name = v.column_name AND code = upper(trim(raw_value, ' '))
WHERE v.column_name IN (SELECT column_name FROM code_labels)
GROUP BY ALL
