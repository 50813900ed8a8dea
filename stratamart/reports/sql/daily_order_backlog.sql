-- uses: wide_sales
SELECT snapshot_date, category, count(*) AS open_lines,
    coalesce(sum(sales_amount), 0)::BIGINT AS open_amount,
    count(*) FILTER (due_date < snapshot_date) AS overdue_lines
FROM (
    SELECT category, sales_amount, due_date,
        order_date + unnest(range(least(shipping_date, DATE '2025-01-01') - order_date))::INT
            AS snapshot_date
    FROM wide_sales
)
GROUP BY ALL
