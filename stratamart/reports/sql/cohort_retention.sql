-- uses: wide_sales
WITH dated AS (
    SELECT *, min(order_month) OVER (PARTITION BY customer_key) AS cohort_month
    FROM wide_sales
    WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_key) AS cohort_size FROM dated GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, order_month)::INT AS months_since,
    count(DISTINCT customer_key) AS active_customers, cohort_size,
    coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount
FROM dated JOIN cohorts USING (cohort_month)
GROUP BY ALL
