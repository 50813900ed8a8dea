-- uses: wide_sales
SELECT c.gender, c.marital_status,
    (year(age(DATE '2025-01-01', c.birthdate)) // 10 * 10)::INT AS age_band,
    count(DISTINCT c.customer_key) AS customers, count(DISTINCT w.customer_key) AS buyers,
    coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount
FROM dim_customers c LEFT JOIN wide_sales w ON w.customer_key = c.customer_key
GROUP BY ALL
