-- uses: split_composite_key
SELECT upper(rtrim(id, ' ')) AS category_id,
    if(bool_and(of_product), 'unknown', 'unused') AS problem,
    count(*) FILTER (of_product) AS product_rows, count(*) FILTER (NOT of_product) AS category_rows
FROM (
    SELECT cat_id, true FROM split_composite_key UNION ALL SELECT id, false FROM erp_px_cat_g1v2
) ids(id, of_product)
WHERE id IS NOT NULL
GROUP BY category_id
HAVING count(DISTINCT of_product) = 1
