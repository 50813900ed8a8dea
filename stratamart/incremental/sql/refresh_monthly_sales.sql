-- uses: silver_sales, upsert_sales_orders
SELECT date_trunc('month', sls_order_dt)::DATE AS order_month,
    upper(rtrim(sls_prd_key, ' ')) AS product_number,
    count(*) FILTER (NOT merged) AS old_lines,
    coalesce(sum(sls_sales) FILTER (NOT merged), 0)::BIGINT AS old_amount,
    count(*) FILTER (merged) AS new_lines,
    coalesce(sum(sls_sales) FILTER (merged), 0)::BIGINT AS new_amount
FROM (
    SELECT *, false AS merged FROM silver_sales
    UNION ALL BY NAME SELECT *, true AS merged FROM upsert_sales_orders
)
GROUP BY ALL
HAVING old_lines <> new_lines OR old_amount <> new_amount
