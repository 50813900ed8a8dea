-- uses: ranked_customer_records
SELECT * EXCLUDE (daily, place),
    if(daily, TIMESTAMP '2025-02-01', TIMESTAMP '2025-01-01') AS dwh_create_date,
    CASE WHEN NOT daily THEN 'unchanged'
        WHEN bool_and(daily) OVER (PARTITION BY cst_id) THEN 'inserted'
        ELSE 'updated' END AS change_type
FROM ranked_customer_records
QUALIFY row_number() OVER (
    PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS LAST, daily, place
) = 1
