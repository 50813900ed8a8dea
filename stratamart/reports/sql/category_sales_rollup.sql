-- uses: wide_sales
SELECT CASE grouping(category, subcategory) WHEN 0 THEN 'subcategory' WHEN 1 THEN 'category'
        ELSE 'total' END AS row_level,
    category, subcategory, count(*) AS line_count, coalesce(sum(w.quantity), 0)::BIGINT AS quantity,
    coalesce(sum(w.sales_amount), 0)::BIGINT AS sales_amount,
    coalesce(sum(w.sales_amount), 0) / (SELECT nullif(sum(sales_amount), 0) FROM wide_sales)
        AS amount_share
FROM wide_sales w
GROUP BY ROLLUP (category, subcategory)
HAVING count(*) > 0
