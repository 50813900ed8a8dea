-- uses: wide_sales
SELECT grouping(country, product_line, order_year)::INT AS rolled_up, country, product_line,
    order_year, count(*) AS line_count, count(DISTINCT order_id) AS orders,
    coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount
FROM (SELECT *, year(order_date)::INT AS order_year FROM wide_sales)
GROUP BY CUBE (country, product_line, order_year)
HAVING count(*) > 0
