-- uses: wide_sales
WITH loaded AS (
    SELECT date_trunc('month', order_day)::DATE AS order_month,
        count(*) AS bronze_rows, coalesce(sum(sls_sales), 0)::BIGINT AS bronze_amount,
        count(*) AS silver_rows, coalesce(sum(amount), 0)::BIGINT AS silver_amount
    FROM all_sales_lines
    WHERE extract_date IS NULL
    GROUP BY ALL
)
SELECT l.*, count(*) AS gold_rows, coalesce(sum(sales_amount), 0)::BIGINT AS gold_amount,
    count(*) FILTER (product_key IS NULL OR customer_key IS NULL) AS orphan_rows
FROM loaded l JOIN wide_sales w ON w.order_month IS NOT DISTINCT FROM l.order_month
GROUP BY ALL
