-- Cleaned records of the full and the daily extracts; of an id's records, the lowest place wins.
SELECT cst_id, cst_key, trim(r.cst_firstname, ' ') AS cst_firstname,
    trim(r.cst_lastname, ' ') AS cst_lastname,
    coalesce(MAP {'S': 'Single', 'M': 'Married'}[upper(trim(r.cst_marital_status, ' '))], 'n/a')
        AS cst_marital_status,
    coalesce(MAP {'F': 'Female', 'M': 'Male'}[upper(trim(r.cst_gndr, ' '))], 'n/a') AS cst_gndr,
    cst_create_date, extract_date IS NOT NULL AS daily,
    row_number() OVER (
        PARTITION BY cst_id
        ORDER BY r.cst_create_date DESC NULLS LAST, r.cst_key NULLS FIRST,
            r.cst_firstname NULLS FIRST,
            r.cst_lastname NULLS FIRST, r.cst_marital_status NULLS FIRST, r.cst_gndr NULLS FIRST
    ) AS place
FROM (FROM crm_cust_info UNION ALL BY NAME FROM crm_cust_delta) r
WHERE cst_id IS NOT NULL
