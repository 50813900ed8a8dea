-- uses: wide_sales
SELECT country, order_month, count(*) AS line_count, count(waited) AS shipped_lines,
    count(waited) FILTER (shipping_date > due_date) AS late_lines, avg(waited) AS mean_days,
    list(waited ORDER BY waited NULLS LAST)[(count(waited) + 1) // 2]::INT AS median_days
FROM (
    SELECT *, if(shipping_date >= order_date, shipping_date - order_date, NULL) AS waited
    FROM wide_sales
    WHERE order_date IS NOT NULL
)
GROUP BY country, order_month
