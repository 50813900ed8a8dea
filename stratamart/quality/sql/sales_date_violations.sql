-- uses: all_sales_lines
SELECT sls_ord_num, sls_prd_key, column_name, raw_value,
    CASE WHEN coalesce(raw_value, 0) = 0 THEN 'missing'
        WHEN raw_value NOT BETWEEN 10000000 AND 99999999 THEN 'malformed'
        WHEN real_day IS NULL THEN 'impossible'
        WHEN real_day < order_day THEN 'before_order' END AS fault
FROM (
    SELECT *, unnest(['sls_order_dt', 'sls_ship_dt', 'sls_due_dt']) AS column_name,
        unnest([sls_order_dt, sls_ship_dt, sls_due_dt]) AS raw_value,
        unnest([order_day, ship_day, due_day]) AS real_day
    FROM all_sales_lines
    WHERE extract_date IS NULL
)
WHERE fault IS NOT NULL
