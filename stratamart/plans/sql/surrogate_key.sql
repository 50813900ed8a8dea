SELECT row_number() OVER (
    ORDER BY cst_id NULLS FIRST, cst_create_date NULLS FIRST, cst_key NULLS FIRST,
        cst_firstname NULLS FIRST, cst_lastname NULLS FIRST, cst_marital_status NULLS FIRST,
        cst_gndr NULLS FIRST
) AS record_key, *
FROM crm_cust_info
