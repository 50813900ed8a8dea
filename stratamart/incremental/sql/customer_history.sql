-- uses: ranked_customer_records
SELECT cst_id, (row_number() OVER history)::INT AS version_no, cst_key, cst_firstname, cst_lastname,
    cst_marital_status, cst_gndr, cst_create_date AS valid_from,
    lead(cst_create_date) OVER history - 1 AS valid_to
FROM (
    SELECT DISTINCT ON (cst_id, cst_create_date) *
    FROM ranked_customer_records
    WHERE NOT daily
    ORDER BY place
)
WINDOW history AS (PARTITION BY cst_id ORDER BY cst_create_date NULLS FIRST)
