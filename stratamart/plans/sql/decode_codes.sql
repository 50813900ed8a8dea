-- uses: product_lines
SELECT p.* REPLACE (coalesce(label, 'n/a') AS prd_line)
FROM crm_prd_info p LEFT JOIN product_lines ON code = upper(trim(p.prd_line, ' '))
