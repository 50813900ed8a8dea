-- uses: ranked_customer_records
SELECT customer_id, row_number() OVER (ORDER BY first_load, customer_id) AS customer_key, first_load
FROM (
    SELECT cst_id AS customer_id, min(if(daily, 2, 1)) AS first_load
    FROM ranked_customer_records
    GROUP BY cst_id
)
