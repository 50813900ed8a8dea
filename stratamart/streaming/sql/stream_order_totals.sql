-- uses: cleaned_sales_lines
SELECT order_number, count(DISTINCT extract_date) AS deliveries,
    max(extract_date) AS last_extract_date,
    count(*) FILTER (latest) AS line_count,
    count(*) FILTER (latest AND sls_ship_dt IS NULL) AS unshipped_lines,
    coalesce(sum(sls_sales) FILTER (latest), 0)::BIGINT AS sales_amount
FROM (
    SELECT *, upper(rtrim(sls_ord_num, ' ')) AS order_number,
        extract_date = max(extract_date) OVER (PARTITION BY order_number) AS latest
    FROM cleaned_sales_lines
    WHERE extract_date IS NOT NULL AND sls_ord_num IS NOT NULL
)
GROUP BY order_number
