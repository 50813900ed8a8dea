SELECT DISTINCT ON (cst_id)
    cst_id,
    cst_key,
    trim(r.cst_firstname, ' ') AS cst_firstname,
    trim(r.cst_lastname, ' ') AS cst_lastname,
    coalesce(MAP {'S': 'Single', 'M': 'Married'}[upper(trim(r.cst_marital_status, ' '))], 'n/a')
        AS cst_marital_status,
    coalesce(MAP {'F': 'Female', 'M': 'Male'}[upper(trim(r.cst_gndr, ' '))], 'n/a') AS cst_gndr,
    cst_create_date,
    TIMESTAMP '2025-01-01' AS dwh_create_date
FROM crm_cust_info r
WHERE cst_id IS NOT NULL
ORDER BY cst_id, r.cst_create_date DESC NULLS LAST, r.cst_key NULLS FIRST,
    r.cst_firstname NULLS FIRST, r.cst_lastname NULLS FIRST, r.cst_marital_status NULLS FIRST,
    r.cst_gndr NULLS FIRST
